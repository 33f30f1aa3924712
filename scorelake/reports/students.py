"""Reports that track students over time or compare them with their cohort."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from scorelake.functions.numbers import percent
from scorelake.model import LEVEL_ID
from scorelake.operators.frames import all_not_null
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import max_before, sum_before, with_running_aggregates
from scorelake.storage.scratch import materialize
from scorelake.warehouse.results import (
    get_first_record_per_key,
    is_pass,
    with_course,
    with_exam_date,
)

_STUDENT_COURSE_KEY = ["student_id", "course_name"]
_EXAM_ORDER = ["exam_date", "row_id"]


def _materialize_course_history(
    results: DataFrame, test_details: DataFrame, as_of: date, value_column: str
) -> DataFrame:
    """Materialize the history of ``value_column`` per student and course, up to ``as_of``."""
    enriched = with_exam_date(with_course(results, test_details))
    valid_results = enriched.filter(
        all_not_null(*_STUDENT_COURSE_KEY, value_column) & (col("exam_date") <= as_of)
    )
    return materialize(
        valid_results.select(*_STUDENT_COURSE_KEY, *_EXAM_ORDER, value_column)
    )


def compute_course_progress(
    results: DataFrame, test_details: DataFrame, as_of: date
) -> DataFrame:
    """Return each student's first and last score, gain and failure streaks in each course."""
    history = _materialize_course_history(
        results, test_details, as_of, "standard_score"
    )
    # Gaps and islands: failures after the same pass form one streak, ended by the next pass, if any.
    last_pass = max_before(when(is_pass(), struct(*_EXAM_ORDER)))
    result = struct(*_EXAM_ORDER, "standard_score")
    streaks = (
        with_running_aggregates(
            history, _STUDENT_COURSE_KEY, _EXAM_ORDER, {"last_pass": last_pass}
        )
        .groupBy(*_STUDENT_COURSE_KEY, "last_pass")
        .agg(
            count("*").alias("results"),
            count_if(~is_pass()).alias("failures"),
            F.min(result).alias("first"),
            F.max(result).alias("last"),
        )
    )
    first_result = F.min("first")
    last_result = F.max("last")
    current_streak = when(col("failures") == col("results"), col("failures")).otherwise(
        0
    )
    return streaks.groupBy(*_STUDENT_COURSE_KEY).agg(
        F.sum("results").alias("result_count"),
        first_result["exam_date"].alias("first_date"),
        first_result["standard_score"].alias("first_score"),
        last_result["exam_date"].alias("last_date"),
        last_result["standard_score"].alias("last_score"),
        (last_result["standard_score"] - first_result["standard_score"]).alias("gain"),
        F.max("failures").alias("longest_fail_run"),
        F.max(current_streak).alias("current_fail_run"),
    )


def count_group_transitions(
    results: DataFrame, test_details: DataFrame, grading_groups: DataFrame, as_of: date
) -> DataFrame:
    """Count grading group transitions between each student's consecutive results in a course."""
    groups = get_first_record_per_key(grading_groups, LEVEL_ID, ["grading_group"])
    history = _materialize_course_history(
        lookup(results, groups, [LEVEL_ID]), test_details, as_of, "grading_group"
    )
    previous = max_before(struct(*_EXAM_ORDER, "grading_group"))
    transitions = (
        with_running_aggregates(
            history, _STUDENT_COURSE_KEY, _EXAM_ORDER, {"previous": previous}
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            "course_name",
            col("previous.grading_group").alias("from_group"),
            col("grading_group").alias("to_group"),
        )
        .agg(count("*").alias("transition_count"))
    )
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("course_name", "from_group")
    )
    return transitions.withColumn(
        "share_percent", percent(col("transition_count"), outgoing_total)
    )


def compute_cohort_norms(results: DataFrame) -> DataFrame:
    """Return each result's percentile rank and T-score within its assessment type and school year.

    Ranks are computed once per distinct score and joined back, so results are never sorted.
    """
    cohort_keys = ["assessment_type", "school_year"]
    score = col("standard_score")
    scored_results = materialize(
        results.filter(all_not_null(*cohort_keys, "standard_score")).select(
            "row_id", "student_id", *cohort_keys, score
        )
    )
    cohort_stats = scored_results.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size"),
        avg(score).alias("mean"),
        when(F.min(score) < F.max(score), stddev_samp(score)).alias("deviation"),
    )
    score_counts = materialize(
        scored_results.groupBy(*cohort_keys, score).agg(count("*").alias("equal"))
    )
    cumulative_counts = with_running_aggregates(
        score_counts,
        cohort_keys,
        ["standard_score"],
        {"lower": sum_before(col("equal"))},
    )
    norms = lookup(cumulative_counts, cohort_stats, cohort_keys).select(
        *cohort_keys,
        score,
        "cohort_size",
        percent(col("lower") + col("equal") / 2, col("cohort_size")).alias(
            "percentile_rank"
        ),
        (50 + 10 * try_divide(score - col("mean"), col("deviation"))).alias("t_score"),
    )
    return lookup(scored_results, materialize(norms), [*cohort_keys, "standard_score"])
