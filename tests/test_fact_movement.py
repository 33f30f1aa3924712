"""Test shuffles during surrogate key assignment for facts. All rows are synthetic."""

import pytest

from scorelake.warehouse import star
from tests.comparison import collect_sorted_rows
from tests.tables import result, create_results_df
from tests.test_data_movement import count_shuffled_rows


@pytest.fixture
def build(spark):
    details_df = spark.sql("SELECT 1L row_id, 'M1' assessment_type, 'of the test' note")
    grading_groups_df = spark.sql(
        "SELECT 'L1' assessment_level_id, 1L grading_group_key"
    )
    return lambda results_df: star.build_fact_tests(
        results_df, details_df, grading_groups_df
    )


def test_row_position_is_shuffled_only_once(spark, build):
    facts_df = build(create_results_df(spark, result(9, note="a"), result(4, note="b")))
    assert count_shuffled_rows(facts_df, "row_id") == 2
    assert count_shuffled_rows(facts_df, "row_id", "_position_0") == 0
    assert collect_sorted_rows(facts_df.select("row_id", "fact_test_key")) == [
        (4, 1),
        (9, 2),
    ]


def test_results_without_position_are_numbered_by_columns_shared_with_details(
    spark, build
):
    results_df = create_results_df(
        spark, result(4, note="b"), result(9, note="a")
    ).drop("row_id", "received_at")
    assert collect_sorted_rows(build(results_df).select("note_x", "fact_test_key")) == [
        ("a", 1),
        ("b", 2),
    ]
