"""Time-based train/test splits and point-in-time features for a cut-off date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    date_diff,
    lit,
    max_by,
    stddev_samp,
    struct,
    when,
)

from scorelake.operators.cleanse import deduplicate_rows
from scorelake.operators.frames import all_not_null
from scorelake.warehouse.results import is_score_in_range, is_pass, with_exam_date

# The default cut-off: the first day of the 2024/25 school year.
CUTOFF = date(2024, 8, 1)


def add_years(cutoff: date, years: int) -> Column:
    """Return the cut-off date shifted by ``years``, which may be negative."""
    return add_months(lit(cutoff), 12 * years)


def is_history(cutoff: date) -> Column:
    """Return whether a result has an in-range score and an exam date before the cut-off."""
    return is_score_in_range() & (col("exam_date") < cutoff)


def is_in_year(cutoff: date, year_offset: int = 0) -> Column:
    """Return whether the exam date falls in the given year relative to the cut-off.

    Offset 0 is the year starting at the cut-off, -1 is the year before, and so on.
    """
    exam_date = col("exam_date")
    return (exam_date >= add_years(cutoff, year_offset)) & (
        exam_date < add_years(cutoff, year_offset + 1)
    )


def score_if(condition: Column) -> Column:
    """Return the score if it is in range and the condition holds, otherwise null."""
    return when(condition & is_score_in_range(), col("standard_score"))


def features_as_of(raw_results: DataFrame, cutoff: date) -> DataFrame:
    """Compute point-in-time features for each student as of the cut-off.

    Late-arriving rows are excluded, so the table can be rebuilt at any time. The input must be raw
    results, because the duplicate that silver retains may have arrived after the cut-off.
    """
    score = col("standard_score")
    exam_date = col("exam_date")
    return (
        with_exam_date(
            deduplicate_rows(raw_results.filter(col("received_at") < cutoff), sift=True)
        )
        .filter(all_not_null("student_id") & is_history(cutoff))
        .groupBy("student_id")
        .agg(
            count("*").alias("result_count"),
            avg(score).alias("avg_score"),
            stddev_samp(score).alias("score_stddev"),
            F.min(score).alias("min_score"),
            avg(is_pass().cast("double")).alias("pass_share"),
            count_distinct("school_id").alias("school_count"),
            max_by(score, struct(exam_date, "row_id")).alias("last_score"),
            date_diff(lit(cutoff), F.max(exam_date)).alias("days_since_last"),
            avg(score_if(is_in_year(cutoff, -1))).alias("recent_avg_score"),
        )
    )
