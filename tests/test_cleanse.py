"""Test header standardization, missing values, deduplication, and date and number parsing."""

from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scorelake.cleaning import clean_table
from scorelake.functions.dates import parse_day_first
from scorelake.functions.names import (
    WHITESPACE,
    normalize_header,
    standardize_header,
    standardize_name,
)
from scorelake.functions.numbers import parse_plain_number, percent, round_two_places
from scorelake.model import GRADING_GROUPS, HEADER_ALIASES
from scorelake.operators.cleanse import (
    SHEET_POSITION,
    OnMissing,
    deduplicate_rows,
    has_columns,
    rename_columns,
    split_valid_rows,
    union_rejected_rows,
)
from tests.comparison import collect_sorted_rows


def apply_to_texts(spark, transform, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", transform(col("text"))).collect())


def test_header_standardization_matches_in_spark_and_python(spark):
    expected = {
        " Student  ID ": "student__id",
        "\tRoom No.\xa0\n": "room_no.",
        "PRÜFER": "prüfer",
        "Assessement Level ID": "assessment_level_id",
        "a\tb": "a\tb",
        WHITESPACE: "",
    }
    assert (
        apply_to_texts(
            spark, lambda text: standardize_name(text, HEADER_ALIASES), expected
        )
        == expected
    )
    assert {
        header: standardize_header(header, HEADER_ALIASES) for header in expected
    } == expected
    assert normalize_header(" Student  ID ") == "student  id"


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.text())
def test_standardize_header_is_idempotent(header):
    standardized = standardize_header(header, HEADER_ALIASES)
    assert standardize_header(standardized, HEADER_ALIASES) == standardized


def test_header_collision_error_names_both_columns(spark):
    with pytest.raises(ValueError, match="'A B', 'a_b'"):
        rename_columns(
            spark.sql("SELECT 1 `A B`, 2 a_b"),
            lambda name: standardize_header(name, {}),
        )


def test_parses_only_strict_day_first_dates(spark):
    valid = {
        "1/2/2001": date(2001, 2, 1),
        "29/02/2000": date(2000, 2, 29),
        "22/09/1677": date(1677, 9, 22),
        "11/4/2262": date(2262, 4, 11),
    }
    invalid = [
        "29/02/1900",
        "2001-02-01",
        "01/02/01",
        "21/09/1677",
        "12/04/2262",
        "2/13/2001",
    ]
    invalid += [
        " 1/2/2001",
        "1/2/2001\n",
        "1/2/2001 09:30",
        "0/1/2001",
        "١/٢/٢٠٠١",
        "",
        None,
    ]
    assert apply_to_texts(
        spark, parse_day_first, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parses_only_plain_decimal_numbers(spark):
    valid = {"61.5": 61.5, "-1": -1.0, "007": 7.0}
    invalid = ["61,5", "absent", " 5", "5.", ".5", "+5", "1e3", "NaN", "5d", "5\n"]
    parsed = apply_to_texts(spark, parse_plain_number, [*valid, *invalid])
    assert parsed == valid | dict.fromkeys(invalid)


def test_rounds_half_away_from_zero(spark):
    fractions_df = spark.sql(
        "VALUES (201, 20000), (-201, 20000), (1, 3), (1, 0) AS t(part, whole)"
    )
    rates_df = fractions_df.select(round_two_places(percent(col("part"), col("whole"))))
    assert collect_sorted_rows(rates_df) == [(None,), (-1.01,), (1.01,), (33.33,)]


def test_null_and_nan_keys_are_rejected(spark):
    valid_df, invalid_df = split_valid_rows(
        spark.sql("VALUES (1d), (double('NaN')), (NULL) AS t(k)"), ["k"]
    )
    assert (collect_sorted_rows(valid_df), collect_sorted_rows(invalid_df)) == (
        [(1.0,)],
        [(None,), (None,)],
    )


def test_missing_required_column_rejects_no_rows(spark, caplog):
    valid_df, invalid_df = split_valid_rows(spark.range(3), ["student_id"])
    assert (valid_df.count(), invalid_df.count()) == (3, 0)
    assert "student_id" in caplog.text


def test_missing_column_policies(spark, caplog):
    assert not has_columns(spark.range(1), ["level"], OnMissing.SKIP)
    assert not caplog.text
    with pytest.raises(ValueError, match=r"Available columns: \['id'\]"):
        has_columns(spark.range(1), ["level"], OnMissing.FAIL)


def test_clean_table_validates_before_deduplicating_and_keeps_extra_columns(spark):
    raw_df = spark.sql(
        "VALUES ('L1', 1), ('L1', 1), ('L1', 2), (NULL, 3), (NULL, 3)"
        " AS t(`Assessement Level ID`, `Room No.`)"
    )
    cleaned = clean_table(raw_df, GRADING_GROUPS)
    assert cleaned.kept.columns == ["assessment_level_id", "room_no."]
    assert collect_sorted_rows(cleaned.kept) == [("L1", 1), ("L1", 2)]
    assert collect_sorted_rows(cleaned.rejected) == [(None, 3), (None, 3)]


def test_deduplication_keeps_first_row_lineage_and_is_idempotent(spark):
    df = spark.sql(
        "VALUES (2, 0, 1, 'early', NULL), (1, 3, 9, 'late', NULL), (3, 0, 1, 'late', 'x')"
        " AS t(workbook_id, sheet_index, row_no, received_at, note)"
    )
    expected = [(1, 3, 9, "late", None), (3, 0, 1, "late", "x")]
    lineage_columns = [*SHEET_POSITION, "received_at"]
    assert collect_sorted_rows(deduplicate_rows(df, lineage_columns)) == expected
    second_pass_df = deduplicate_rows(
        deduplicate_rows(df, lineage_columns), lineage_columns, count_as="copies"
    )
    assert collect_sorted_rows(second_pass_df) == [(*row, 1) for row in expected]


def test_source_columns_with_lineage_names_are_treated_as_data(spark):
    raw_df = spark.sql(
        "VALUES (1, 'L1', 1, 5, 7), (2, 'L1', 2, 5, 7), (3, 'L1', 1, 6, 7), (4, 'L1', 1, 5, 8),"
        " (5, 'L1', 1, 5, 7) AS t(row_id, assessment_level_id, `Row No`, `Copy Count`, `Row ID`)"
    )
    cleaned_df = clean_table(raw_df, GRADING_GROUPS).kept
    assert cleaned_df.columns[2:] == ["row_no_sent", "copy_count", "row_id_sent"]
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(raw_df)[:4]
    assert deduplicate_rows(spark.sql("VALUES (1), (2) AS t(row_no)")).count() == 2


def test_union_rejected_rows_casts_conflicting_types_to_string(spark):
    rejected_dfs = {"a": spark.sql("SELECT 7 id, 1 n"), "b": spark.sql("SELECT 'x' id")}
    assert collect_sorted_rows(union_rejected_rows(rejected_dfs)) == [
        ("a", "7", 1),
        ("b", "x", None),
    ]
