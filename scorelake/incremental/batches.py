"""Split a backlog into load batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit


def split_by_year(df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split rows into one batch per calendar year of ``received_at``, oldest year first."""
    received_at = col("received_at")
    years = sorted(
        year for (year,) in df.select(F.year(received_at)).distinct().collect()
    )

    def filter_by_year(year: int) -> DataFrame:
        year_start = lit(date(year, 1, 1))
        return df.filter(
            (received_at >= year_start) & (received_at < add_months(year_start, 12))
        )

    return [(year, filter_by_year(year)) for year in years]
