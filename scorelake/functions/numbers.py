"""Numeric parsing and arithmetic helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    least,
    lit,
    regexp_replace,
    rint,
    try_divide,
    when,
)

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_plain_number(text: Column, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and fraction; null for other text, such as '61,5'.

    Integer types accept an all-zero fractional part, which spreadsheets often write.
    """
    numeric_text = when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
    if data_type in ("int", "bigint"):
        numeric_text = regexp_replace(numeric_text, r"\.0+\z", "")
    return numeric_text.try_cast(data_type)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is zero.

    Dividing last preserves exact rounding ties, such as 12.345, for `round_two_places`.
    """
    return try_divide(part * 100.0, total)


def round_two_places(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(value, 2)


def deterministic_sum(value: Column) -> Column:
    """Sum values so that the result does not depend on task completion order.

    Each value is first rounded to the nearest multiple of 1/4096, which doubles can add exactly.
    """
    return F.sum(rint(value * 4096) / 4096)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
