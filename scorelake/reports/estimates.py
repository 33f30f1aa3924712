"""Approximate reports built on mergeable sketches, whose size is bounded regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from scorelake.operators.frames import all_not_null

NORM_PERCENTILES = (10, 25, 50, 75, 90)

# The rank error of a percentile is at most 1/1000 of the group size.
_PERCENTILE_ACCURACY = 1000
# Distinct counts are exact up to 2^14 values, with a standard error of 0.8 percent above that.
_SKETCH_SIZE_LOG2 = 14


def estimate_score_percentiles(
    results: DataFrame, percentiles: Sequence[int] = NORM_PERCENTILES
) -> DataFrame:
    """Estimate score percentiles per assessment type and overall (null ``assessment_type``)."""
    fractions = [percentile / 100 for percentile in percentiles]
    rollup_df = (
        results.filter(all_not_null("assessment_type", "standard_score"))
        .rollup("assessment_type")
        .agg(
            count("*").alias("result_count"),
            percentile_approx("standard_score", fractions, _PERCENTILE_ACCURACY).alias(
                "score"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    return rollup_df.select(
        "assessment_type", "result_count", inline(arrays_zip("percentile", "score"))
    ).select("assessment_type", "percentile", "result_count", "score")


def estimate_distinct_students(results: DataFrame) -> DataFrame:
    """Estimate distinct students assessed per school and year, per school, per year and overall.

    Builds one theta sketch per school and year, then merges them for the coarser groups. A sketch
    retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    group_keys = ["school_id", "school_year"]
    # Hash ids first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("student_id"), _SKETCH_SIZE_LOG2)
    merged_sketch = theta_union_agg("students", _SKETCH_SIZE_LOG2)
    return (
        results.filter(all_not_null(*group_keys, "student_id"))
        .groupBy(*group_keys)
        .agg(count("*").alias("rows"), sketch.alias("students"))
        .cube(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            theta_sketch_estimate(merged_sketch).alias("student_estimate"),
        )
    )
