"""Test approximate reports and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import col
from scorelake.quality.results import sample_per_group
from scorelake.reports import estimates, queries
from tests.comparison import collect_sorted_rows


def assert_percentiles_are_close(estimated: list[tuple], scores: list[tuple]) -> None:
    groups = defaultdict(list)
    for assessment_type, score in sorted(scores, key=lambda pair: pair[1]):
        groups[assessment_type].append(score)
        groups[None].append(score)
    assert len(estimated) == 5 * len(groups)
    for assessment_type, percentile, size, score in estimated:
        group = groups[assessment_type]
        assert size == len(group) and score in group
        assert bisect_left(group, score) <= (percentile / 100 + 0.002) * size + 1
        assert bisect_right(group, score) >= (percentile / 100 - 0.002) * size - 1


def test_approx_percentiles_of_high_cardinality_scores(spark):
    scores_df = spark.range(120_000).selectExpr(
        "if(id % 9 = 0, 'rare', 'common') assessment_type",
        "pow(hash(id), 3) standard_score",
    )
    assert_percentiles_are_close(
        collect_sorted_rows(estimates.estimate_score_percentiles(scores_df)),
        collect_sorted_rows(scores_df),
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(240_000).selectExpr(
        "concat('S', id div 2) student_id",
        "'A' school_id",
        "string(id % 2) school_year",
    )
    baseline = collect_sorted_rows(
        estimates.estimate_distinct_students(df).drop("row_count")
    )
    assert all(abs(estimate - 120_000) < 0.03 * 120_000 for *_, estimate in baseline)
    duplicated_df = df.union(df.filter("student_id LIKE '%7'")).repartition(5)
    assert (
        collect_sorted_rows(
            estimates.estimate_distinct_students(duplicated_df).drop("row_count")
        )
        == baseline
    )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(40_000).select(
        col("id").alias("row_id"), (col("id") % 1000).alias("g")
    )
    sample = collect_sorted_rows(sample_per_group(df, ["g"], 5, seed=42))
    assert abs(sum(row_id < 20_000 for row_id, *_ in sample) / 5000 - 0.5) < 0.03
    assert (
        collect_sorted_rows(sample_per_group(df.repartition(7), ["g"], 5, seed=42))
        == sample
    )
    assert collect_sorted_rows(sample_per_group(df, ["g"], 5, seed=43)) != sample
