"""Shared helpers for test result analysis: exam dates, course lookups and pass rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, struct

from scorelake.functions.dates import parse_day_first
from scorelake.functions.numbers import percent
from scorelake.model import MAX_SCORE, MIN_SCORE, PASS_MARK
from scorelake.operators.cleanse import position_columns
from scorelake.operators.frames import with_column_evaluated_once
from scorelake.operators.joins import lookup

# Ingestion order, which can differ from row_id order when there is a backlog.
ARRIVAL_ORDER = ("received_at", "row_id")


def is_pass() -> Column:
    """Return whether the score meets the pass mark. Never null: a null score counts as a fail."""
    return coalesce(col("standard_score") >= PASS_MARK, lit(False))


def is_score_in_range() -> Column:
    """Return whether the score is between 0 and 100, inclusive."""
    return col("standard_score").between(MIN_SCORE, MAX_SCORE)


def pass_rate() -> Column:
    """Return an aggregate for the percentage of passing results, or null for empty input."""
    return percent(count_if(is_pass()), count("*"))


def with_exam_date(results: DataFrame) -> DataFrame:
    """Add ``exam_date`` by parsing ``assessment_date``. Invalid dates become null."""
    return with_column_evaluated_once(
        results, "exam_date", parse_day_first(col("assessment_date"))
    )


def get_first_record_per_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping ``columns`` from the first record in source order."""
    first_record = min_by(struct(*columns), struct(*position_columns(df)))
    return df.groupBy(key).agg(first_record.alias("first")).select(key, "first.*")


def with_course(results: DataFrame, test_details: DataFrame) -> DataFrame:
    """Add ``course_name`` from the first test detail record for each assessment type."""
    courses = get_first_record_per_key(test_details, "assessment_type", ["course_name"])
    return lookup(results, courses, ["assessment_type"])
