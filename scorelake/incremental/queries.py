"""Incremental loads over a directory of source tables. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.incremental.students import link_pending_results, build_student_versions
from scorelake.model import STUDENTS, TESTS
from scorelake.sources.tables import read_raw
from scorelake.storage.files import write_parquet
from scorelake.storage.lake import Lake


def student_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the SCD Type 2 dimension that tracks each student's name and school."""
    lake = lake or Lake.scratch(spark)
    versions_df = build_student_versions(read_raw(spark, data_dir, STUDENTS))
    return write_parquet(versions_df, lake.gold("dim_student_history"))


def late_student_backfill(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Link results to late-arriving students and store unmatched results as pending."""
    return link_pending_results(
        lake or Lake.scratch(spark),
        read_raw(spark, data_dir, TESTS),
        read_raw(spark, data_dir, STUDENTS),
    )
