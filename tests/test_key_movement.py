"""Tests for the shuffle volume of key lookups and distinct counts. All data is synthetic."""

from scorelake.operators.profiling import compute_column_counts
from scorelake.warehouse import star
from tests.comparison import collect_sorted_rows
from tests.tables import result, create_results_df
from tests.test_data_movement import count_shuffled_rows


def test_counting_surrogate_keys_does_not_shuffle_one_row_per_key(spark):
    counts_df = compute_column_counts(spark.range(0, 6400, 1, 2))
    assert count_shuffled_rows(counts_df, "value") == 100
    assert collect_sorted_rows(counts_df) == [("id", 6400, 0, 6400)]


def test_column_counts_are_exact_across_full_integer_range(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1, None]
    rows = [
        (number, number and number % 3 - 1, None, str(number)) for number in numbers * 2
    ]
    df = spark.createDataFrame(
        rows, "big bigint, tiny tinyint, unused int, written string"
    )
    assert collect_sorted_rows(compute_column_counts(df)) == [
        ("big", 24, 2, 11),
        ("tiny", 24, 2, 3),
        ("unused", 24, 24, 0),
        ("written", 24, 0, 12),
    ]


def test_small_dimension_keys_are_resolved_before_fact_shuffle(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(star, "MAX_BROADCAST_BYTES", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    grading_groups_df = spark.sql(
        "SELECT 1L grading_group_key, 'good' grading_group"
    ).hint("broadcast")
    dimensions = {star.DIM_GRADING_GROUP.table: grading_groups_df} | {
        dim.table: spark.range(100 if dim is star.DIM_STUDENT else 9).selectExpr(
            f"string(id) {dim.natural_id}", f"id + 1 {dim.key}"
        )
        for dim in star.RESULT_DIMENSIONS
    }
    results_df = create_results_df(
        spark, result(1, student_id="50", teacher_id="2", school_id="3", note="4")
    )
    key_exprs = "row_id fact_test_key", "row_id grading_group_key", "note test_id"
    facts_df = star.build_fact_test_results(
        results_df.selectExpr("*", *key_exprs), dimensions
    )
    facts_df = facts_df.select(*(dim.key for dim in star.RESULT_DIMENSIONS))
    assert count_shuffled_rows(facts_df, "student_id", "teacher_key") == 1
    assert count_shuffled_rows(facts_df, "student_id", "teacher_id") == 0
    assert collect_sorted_rows(facts_df) == [(51, 3, 4, 5)]
