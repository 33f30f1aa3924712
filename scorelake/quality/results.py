"""Analysis of flagged test results: failure reasons, impact on reports, and sampling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when, xxhash64

from scorelake.functions.dates import is_invalid_date
from scorelake.functions.names import column
from scorelake.operators.cleanse import position_columns
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import top_n_per_group
from scorelake.quality.bands import with_band_problem
from scorelake.warehouse.results import with_exam_date


def find_invalid_dates(results: DataFrame, as_of: date) -> DataFrame:
    """Return results with an invalid date and a ``reason`` of 'missing', 'invalid' or 'future'."""
    reason = (
        when(col("assessment_date").isNull(), "missing")
        .when(col("exam_date").isNull(), "invalid")
        .otherwise("future")
    )
    parsed_df = with_exam_date(results)
    return parsed_df.filter(is_invalid_date(col("exam_date"), as_of)).withColumn(
        "reason", reason
    )


def with_quality_flags(
    results: DataFrame, grading_groups: DataFrame, as_of: date
) -> DataFrame:
    """Add non-null ``bad_date`` and ``bad_score`` flags to batch or streaming results."""
    return with_band_problem(with_exam_date(results), grading_groups).select(
        *map(column, results.columns),
        is_invalid_date(col("exam_date"), as_of).alias("bad_date"),
        col("reason").isNotNull().alias("bad_score"),
    )


def compute_impact_by_school(
    results: DataFrame, grading_groups: DataFrame, as_of: date
) -> DataFrame:
    """Compare each school's average score with and without flagged results."""
    is_flagged = col("bad_date") | col("bad_score")
    return (
        with_quality_flags(results, grading_groups, as_of)
        .groupBy("school_id")
        .agg(
            count("*").alias("result_count"),
            count_if(is_flagged).alias("flagged_count"),
            avg("standard_score").alias("avg_score_all"),
            avg(when(~is_flagged, col("standard_score"))).alias("avg_score_clean"),
        )
    )


def sample_per_group(
    df: DataFrame, group_keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, adding ``draw_no`` and the exact ``group_size``.

    Rows are ranked by a seeded hash of their source position, so the sample is uniform and
    independent of partitioning and storage order.
    """
    position = [column(name) for name in position_columns(df)]
    position_hash = xxhash64(lit(seed), *position)
    sampled_df = top_n_per_group(
        df, group_keys, [position_hash, *position], sample_size, "draw_no"
    )
    group_sizes = df.groupBy(*group_keys).agg(count("*").alias("group_size"))
    return lookup(sampled_df, group_sizes, group_keys, match_nulls=True)
