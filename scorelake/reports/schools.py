"""School-level reports. ``results`` refers to the deduplicated silver test results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    lag,
    max_by,
    struct,
    try_divide,
    when,
)

from scorelake.functions.numbers import percent, round_two_places
from scorelake.operators.frames import all_not_null, create_single_row_df
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import (
    sum_after,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from scorelake.storage.scratch import materialize
from scorelake.warehouse.results import ARRIVAL_ORDER, get_first_record_per_key, is_pass

_SCHOOL_YEAR_KEY = ["school_id", "school_year"]


def build_yearly_scorecards(results: DataFrame) -> DataFrame:
    """Return each school's yearly counts, mean, exact median, pass rate, rank and previous mean."""
    counts = materialize(
        results.filter(all_not_null(*_SCHOOL_YEAR_KEY))
        .groupingSets(
            [[*_SCHOOL_YEAR_KEY, "student_id"], [*_SCHOOL_YEAR_KEY, "standard_score"]],
            *(*_SCHOOL_YEAR_KEY, "student_id", "standard_score"),
        )
        .agg(
            F.count("*").alias("results"),
            (grouping("student_id") == 1).alias("per_score"),
        )
    )
    score = col("standard_score")
    frequency = when(col("per_score"), col("results"))
    mean = F.sum(score * frequency) / F.sum(when(score.isNotNull(), frequency))
    pass_count = F.sum(when(is_pass(), frequency).otherwise(0))
    scorecards = counts.groupBy(*_SCHOOL_YEAR_KEY).agg(
        F.sum(frequency).alias("result_count"),
        F.count("student_id").alias("student_count"),
        round_two_places(mean).alias("avg_score"),
        round_two_places(percent(pass_count, F.sum(frequency))).alias(
            "pass_rate_percent"
        ),
    )
    ranked_df = lookup(
        scorecards, _rank_averages_by_year(scorecards), ["school_year", "avg_score"]
    )
    school_window = Window.partitionBy("school_id").orderBy("school_year")
    return lookup(
        ranked_df, _compute_medians(counts.filter(score.isNotNull())), _SCHOOL_YEAR_KEY
    ).select(
        *_SCHOOL_YEAR_KEY,
        *(
            "result_count",
            "student_count",
            "avg_score",
            "median_score",
            "pass_rate_percent",
        ),
        "year_rank",
        lag("avg_score").over(school_window).alias("previous_avg_score"),
    )


def _compute_medians(score_counts: DataFrame) -> DataFrame:
    """Compute the exact median score per school and year from score frequencies.

    The median is the mean of the one or two scores with at most half the results on either side.
    """
    frequency = col("results")
    cumulative_counts = with_running_aggregates(
        score_counts,
        _SCHOOL_YEAR_KEY,
        ["standard_score"],
        {"below": sum_before(frequency), "above": sum_after(frequency)},
    )
    middle_scores = cumulative_counts.filter(
        F.abs(col("below") - col("above")) <= frequency
    )
    return middle_scores.groupBy(*_SCHOOL_YEAR_KEY).agg(
        avg("standard_score").alias("median_score")
    )


def _rank_averages_by_year(scorecards: DataFrame) -> DataFrame:
    """Rank the distinct average scores within each year.

    Averages have two decimal places, so window partitions stay small for any number of schools.
    """
    school_counts = scorecards.groupBy("school_year", "avg_score").agg(
        F.count("*").alias("schools")
    )
    rank_window = Window.partitionBy("school_year").orderBy(
        desc_nulls_last("avg_score")
    )
    rank = F.sum("schools").over(rank_window) - col("schools") + 1
    return school_counts.select("school_year", "avg_score", rank.alias("year_rank"))


def roll_up_municipalities(results: DataFrame, schools: DataFrame) -> DataFrame:
    """Return result and student counts, average and pass rate per school, municipality and overall.

    Each school's municipality comes from its first record, to avoid double-counting results.
    """
    student_totals = results.groupBy("school_id", "student_id").agg(
        F.count("*").alias("results"),
        F.count("standard_score").alias("scored"),
        F.sum("standard_score").alias("score_sum"),
        count_if(is_pass()).alias("passed"),
    )
    municipalities = get_first_record_per_key(schools, "school_id", ["municipality"])
    rollup_level = (
        when(grouping("municipality") == 1, "total")
        .when(grouping("school_id") == 1, "municipality")
        .otherwise("school")
    )
    rollup_df = (
        lookup(student_totals, municipalities, ["school_id"], "inner")
        .rollup("municipality", "school_id")
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("results").alias("result_count"),
            count_distinct("student_id").alias("student_count"),
            try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_score"),
            percent(F.sum("passed"), F.sum("results")).alias("pass_rate_percent"),
        )
    )
    # A rollup of empty input has no grand total row, so merge in one with zero counts.
    empty_total = create_single_row_df(
        results.sparkSession, rollup_level="total", result_count=0, student_count=0
    )
    measures = ("result_count", "student_count", "avg_score", "pass_rate_percent")
    return (
        rollup_df.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("rollup_level", "municipality", "school_id")
        .agg(*(F.max(measure).alias(measure) for measure in measures))
    )


def get_top_students_per_school(
    results: DataFrame, students: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` students in ``students`` by average score per school and year."""
    group_keys = [*_SCHOOL_YEAR_KEY, "student_id"]
    averages = (
        results.filter(all_not_null(*group_keys, "standard_score"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("result_count"),
            round_two_places(avg("standard_score")).alias("avg_score"),
        )
    )
    student_names = get_first_record_per_key(students, "student_id", ["student_name"])
    matched_df = lookup(averages, student_names, ["student_id"], "inner")
    sort_order = [desc("avg_score"), asc("student_id")]
    return top_n_per_group(
        matched_df, _SCHOOL_YEAR_KEY, sort_order, count, "place"
    ).select(
        *_SCHOOL_YEAR_KEY,
        "place",
        "student_id",
        "student_name",
        "result_count",
        "avg_score",
    )


def compute_participation(
    students: DataFrame, results: DataFrame, school_year: str
) -> DataFrame:
    """Count each school's students with a scored result, overall and in ``school_year``.

    Each student's school comes from their latest record, so pass the raw student records.
    Duplicates in either input do not affect the output.
    """
    latest_schools = (
        students.filter(all_not_null("student_id"))
        .groupBy("student_id")
        .agg(max_by("school_id", struct(*ARRIVAL_ORDER)).alias("school_id"))
    )
    tested_students = (
        results.filter(all_not_null("standard_score"))
        .groupBy("student_id")
        .agg(
            bool_or(col("school_year").eqNullSafe(school_year)).alias("tested_in_year")
        )
    )
    student_count = F.count("*")
    tested_count = F.count("tested_in_year")
    return (
        latest_schools.join(tested_students, "student_id", "left")
        .groupBy("school_id")
        .agg(
            student_count.alias("listed_count"),
            tested_count.alias("tested_count"),
            count_if("tested_in_year").alias("tested_in_year_count"),
            (student_count - tested_count).alias("untested_count"),
            percent(tested_count, student_count).alias("participation_percent"),
        )
    )
