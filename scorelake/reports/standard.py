"""The seven standard reports.

``facts`` is the ``fact_test_results`` table, or the result of `star.build_counted_facts`. Reports
behave like an inner join of facts to a dimension, grouped by name: an id that is listed twice
counts twice, and rows with the same name are merged. Facts are pre-aggregated by id before they
are joined to the dimension, which keeps a very large school from skewing the join.

``by`` adds grouping columns, such as the school year, to compute a report per group in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_last,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from scorelake.functions.dates import month_start
from scorelake.functions.numbers import percent, round_two_places
from scorelake.model import PASS_MARK
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import top_n_per_group
from scorelake.storage.scratch import materialize
from scorelake.warehouse.star import FACT_COUNT, with_fact_count

_TOTAL_COLUMNS = ("facts", "scored", "score_sum", "passed")


def _aggregate_totals(
    facts: DataFrame, *keys: str | Column, pass_mark: float = PASS_MARK
) -> DataFrame:
    count, score = col(FACT_COUNT), col("score")
    return (
        with_fact_count(facts)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("facts"),
            F.sum(when(score.isNotNull(), count)).alias("scored"),
            F.sum(score * count).alias("score_sum"),
            F.sum(when(score >= pass_mark, count).otherwise(0)).alias("passed"),
        )
    )


def _aggregate_totals_by_name(
    facts: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    name_columns: Sequence[str],
    by: Sequence[str],
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    totals = _aggregate_totals(facts, *by, natural_key, pass_mark=pass_mark)
    joined = lookup(dimension, totals, [natural_key], "inner")
    return joined.groupBy(*by, *name_columns).agg(
        *(F.sum(total).alias(total) for total in _TOTAL_COLUMNS)
    )


def _avg_score() -> Column:
    return round_two_places(col("score_sum") / col("scored"))


def _pass_rate() -> Column:
    return round_two_places(percent(col("passed"), col("facts")))


def build_school_summary(
    facts: DataFrame,
    dim_school: DataFrame,
    pass_mark: float = PASS_MARK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the result count, average score and pass rate per school name. Null scores count as failures."""
    schools = dim_school.select("school_id", "school_name")
    return _aggregate_totals_by_name(
        facts, schools, "school_id", ["school_name"], by, pass_mark
    ).select(
        *by,
        "school_name",
        col("facts").alias("result_count"),
        _avg_score().alias("avg_score"),
        _pass_rate().alias("pass_rate_percent"),
    )


def average_by_school(
    facts: DataFrame, dim_school: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the average score per school name, highest first."""
    averages = build_school_summary(facts, dim_school, by=by).select(
        *by, "school_name", "avg_score"
    )
    return averages.orderBy(*by, desc_nulls_last("avg_score"))


def pass_rate_by_school(
    facts: DataFrame,
    dim_school: DataFrame,
    pass_mark: float = PASS_MARK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the percentage of results that reach the pass mark per school name, highest first."""
    return (
        build_school_summary(facts, dim_school, pass_mark, by)
        .select(*by, "school_name", "pass_rate_percent")
        .orderBy(*by, desc("pass_rate_percent"))
    )


def results_by_grading_group(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count facts per grading group, sorted by group. ``student_count`` counts results, not students."""
    return (
        _aggregate_totals(facts, *by, "grading_group")
        .select(*by, "grading_group", col("facts").alias("student_count"))
        .orderBy(*by, asc_nulls_last("grading_group"))
    )


def best_students(
    facts: DataFrame, dim_student: DataFrame, count: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the students with the highest average score, breaking ties by lowest id, then name."""
    student_columns = ["student_id", "student_name"]
    totals = _aggregate_totals_by_name(
        facts, dim_student.select(*student_columns), "student_id", student_columns, by
    )
    averages = totals.select(*by, *student_columns, _avg_score().alias("avg_score"))
    sort_order = [desc_nulls_last("avg_score"), *map(asc_nulls_last, student_columns)]
    if by:
        ranked = top_n_per_group(averages, by, sort_order, count, "place")
        return ranked.orderBy(*by, "place").drop("place")
    return averages.orderBy(*sort_order).limit(count)


def average_by_teacher(
    facts: DataFrame, dim_teacher: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the average student score per teacher name, highest first."""
    teachers = dim_teacher.select("teacher_id", "teacher_name")
    return (
        _aggregate_totals_by_name(facts, teachers, "teacher_id", ["teacher_name"], by)
        .select(*by, "teacher_name", _avg_score().alias("avg_student_score"))
        .orderBy(*by, desc_nulls_last("avg_student_score"))
    )


def difficulty_by_test(
    facts: DataFrame, dim_test: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean score and sample standard deviation per test name, lowest mean first.

    The standard deviation is combined from each test's partial mean and variance. A sum of squares
    would need only one aggregation, but loses all precision when scores are large and close together.
    """
    partial_stats = (
        with_fact_count(facts)
        .groupBy(*by, "test_id", FACT_COUNT)
        .agg(
            (F.count("score") * col(FACT_COUNT)).alias("scored"),
            (F.sum("score") * col(FACT_COUNT)).alias("score_sum"),
            avg("score").alias("part_mean"),
            var_pop("score").alias("part_variance"),
        )
    )
    test_names = dim_test.select("test_id", "test_name")
    group_keys = [*by, "test_name"]
    partial_stats = materialize(lookup(test_names, partial_stats, ["test_id"], "inner"))
    mean = try_divide(F.sum("score_sum"), F.sum("scored"))
    means = partial_stats.groupBy(*group_keys).agg(mean.alias("mean"))
    squared_deviations = col("scored") * (
        col("part_variance") + (col("part_mean") - col("mean")) ** 2
    )
    stddev = sqrt(try_divide(F.sum(squared_deviations), F.sum("scored") - 1))
    return (
        lookup(partial_stats, means, group_keys, match_nulls=True)
        .groupBy(*group_keys)
        .agg(
            round_two_places(F.max("mean")).alias("avg_score"),
            round_two_places(stddev).alias("score_stddev"),
        )
        .orderBy(*by, asc_nulls_last("avg_score"))
    )


def average_by_month(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the average score per exam month, oldest first. Null dates sort last."""
    return (
        _aggregate_totals(facts, *by, month_start(col("exam_date")).alias("exam_month"))
        .select(*by, "exam_month", _avg_score().alias("avg_score"))
        .orderBy(*by, asc_nulls_last("exam_month"))
    )
