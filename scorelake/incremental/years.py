"""Results partitioned by school year, so each year can be read or reloaded independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorelake.model import TESTS
from scorelake.sources.tables import get_raw_schema
from scorelake.storage.files import get_compressed_writer, write_parquet
from scorelake.storage.years import (
    YEAR_LABEL,
    get_year_label,
    filter_by_years,
    write_partitioned_by_year,
    year_label,
)


@dataclass(frozen=True)
class ResultsByYear:
    """A Parquet table of results, partitioned by school year."""

    spark: SparkSession
    path: str

    def write(self, results_df: DataFrame) -> None:
        """Overwrite the entire table."""
        write_partitioned_by_year(results_df, self.path)

    def reload(self, results_df: DataFrame, school_year: str | None) -> None:
        """Overwrite one year's partition with its rows in ``results_df``, even if there are none.

        Other partitions are untouched. Old files are replaced only after all new ones are written.
        """
        year_df = results_df.filter(col("school_year").eqNullSafe(school_year))
        if year_df.isEmpty():
            # Dynamic partition overwrite only replaces partitions that have incoming rows.
            partition_path = (
                f"{self.path}/{YEAR_LABEL}={get_year_label(self.spark, school_year)}"
            )
            write_parquet(year_df.limit(0), partition_path)
        else:
            labeled_df = year_df.withColumn(YEAR_LABEL, year_label(col("school_year")))
            writer = get_compressed_writer(labeled_df).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, mode="overwrite", partitionBy=YEAR_LABEL)

    def read(self, *school_years: str | None) -> DataFrame:
        """Read only the partitions for the given school years, or all years if none are given."""
        reader = self.spark.read.schema(f"{get_raw_schema(TESTS)}, {YEAR_LABEL} string")
        return filter_by_years(reader.parquet(self.path), *school_years)
