"""Date helpers, including parsing of the day-first format that schools use."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trunc, try_to_date, when

# The range of full days that fit in a nanosecond timestamp, which downstream dataframe tools
# require. Anything outside it is a typo or a placeholder such as 31/12/9999.
MIN_DATE = date(1677, 9, 22)
MAX_DATE = date(2262, 4, 11)

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def parse_day_first(text: Column) -> Column:
    """Parse strict d/m/yyyy, zero padding optional; null if malformed, invalid or out of range."""
    parsed_date = try_to_date(when(text.rlike(_DAY_FIRST_PATTERN), text), "d/M/yyyy")
    return when(parsed_date.between(MIN_DATE, MAX_DATE), parsed_date)


def is_invalid_date(parsed_date: Column, as_of: date) -> Column:
    """Check whether a parsed date is null or after the as-of date. Never returns null."""
    return coalesce(parsed_date > as_of, lit(True))


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, independent of the session time zone."""
    return (end - start).cast("decimal(20,6)").cast("double")
