"""Tests for the number of input scans per job. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number, spark_partition_id

from scorelake.incremental.results import append_results, appended_results
from scorelake.model import TESTS
from scorelake.operators import ordering
from scorelake.operators.ordering import with_row_number
from scorelake.warehouse import star
from tests.comparison import collect_sorted_rows
from tests.tables import result, create_results_df

POSITION_EXPRESSIONS = {
    "with gaps": "id * 7",
    "null and repeated": "nullif(id % 50, 0)",
    "only null": "bigint(NULL)",
    "negative": "int(id - 200)",
    "one hot": "if(id % 3 = 0, 77, id)",
    "scattered": "xxhash64(id)",
    "extreme": "if(id % 2 = 0, -9223372036854775808L + id, 9223372036854775807L - (id - 1))",
}


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count_row), df.schema), rows_read


def test_build_fact_tests_scans_results_twice(spark):
    results_df, rows_read = with_read_counter(
        create_results_df(spark, *(result(row_id) for row_id in range(40)))
    )
    details_df = spark.sql(
        "VALUES (1L, 'M1'), (2L, 'M1') AS t(row_id, assessment_type)"
    )
    grading_groups_df = spark.sql(
        "SELECT 'L1' assessment_level_id, 1L grading_group_key"
    )
    facts_df = star.build_fact_tests(results_df, details_df, grading_groups_df).select(
        "fact_test_key", "row_id"
    )
    assert collect_sorted_rows(facts_df) == [(i + 1, i // 2) for i in range(80)]
    assert rows_read.value == 2 * 40


@pytest.mark.parametrize("ranges", [3, 1000])
@pytest.mark.parametrize("kind", POSITION_EXPRESSIONS)
def test_row_numbers_match_window_function_for_edge_case_sort_keys(
    spark, monkeypatch, kind, ranges
):
    monkeypatch.setattr(ordering, "MAX_RANGES", ranges)
    df = spark.range(400).selectExpr(f"{POSITION_EXPRESSIONS[kind]} position")
    expected_df = df.withColumn("key", row_number().over(Window.orderBy("position")))
    assert collect_sorted_rows(
        with_row_number(df, ["position"], "key")
    ) == collect_sorted_rows(expected_df)


def test_oversized_range_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_BITS", 20)
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_TASK", 500)
    numbered_df = with_row_number(spark.range(4000), ["id"], "key")
    rows = collect_sorted_rows(numbered_df.withColumn("task", spark_partition_id()))
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1000


def test_append_scans_batch_once(spark, lake):
    append_results(lake, create_results_df(spark, result(1)), 2023, "first")
    batch_df, rows_read = with_read_counter(
        create_results_df(spark, result(2), result(3, note="a"), result(4, note="b"))
    )
    assert append_results(lake, batch_df, 2024, "second").row_count == 2
    assert rows_read.value == 3


def test_append_row_count_handles_empty_batches_null_rows_and_duplicate_ids(
    spark, lake
):
    null_fields = dict.fromkeys(TESTS.columns)
    edge_case_rows = [
        result(1, **null_fields),
        result(2, **null_fields),
        result(3),
        result(3),
        result(3, note=""),
    ]
    batches = [], edge_case_rows, [], [*edge_case_rows, result(9, student_id=None)]
    appended_counts = [
        append_results(lake, create_results_df(spark, *rows), 2024, "run").row_count
        for rows in batches
    ]
    assert appended_counts == [0, 3, 0, 1]
    stored_df = appended_results(lake).read().select("result_key", "row_id")
    assert collect_sorted_rows(stored_df) == [(1, 1), (2, 3), (3, 3), (4, 9)]
