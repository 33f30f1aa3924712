"""Tests for the gold layer: safe publishing, per-year reads and key constraints."""

from dataclasses import replace
from pathlib import Path

import pytest

from scorelake.cli import main
from scorelake.plans.gold import check_constraints
from scorelake.quality.keys import find_primary_key_violations
from scorelake.storage import catalog
from tests.comparison import collect_sorted_rows

FACT_COLUMNS = "test_result_key, student_key, teacher_key, school_key, test_key"
VALID_TABLES = {
    "dim_student": "VALUES (1), (2) AS t(student_key)",
    "dim_teacher": "VALUES (1) AS t(teacher_key)",
    "dim_school": "VALUES (1) AS t(school_key)",
    "dim_grading_group": "VALUES (1) AS t(grading_group_key)",
    "fact_tests": "VALUES (1) AS t(fact_test_key)",
    "dim_test": "VALUES (1) AS t(test_key)",
    "fact_test_results": f"VALUES (1, 1, 1, 1, 1), (2, NULL, 1, 1, 1) AS t({FACT_COLUMNS})",
}


def test_primary_key_violations_are_listed_by_key(spark):
    invalid_df = spark.sql("VALUES (1L), (2), (2), (2), (NULL), (NULL) AS t(k)")
    violations_df = find_primary_key_violations(
        {"damaged": (invalid_df, "k"), "sound": (spark.range(3), "id")}
    )
    assert collect_sorted_rows(violations_df) == [
        ("damaged", None, "null", 2),
        ("damaged", 2, "duplicate", 3),
    ]
