"""Queries over delivered workbooks and their bronze sheet rows."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.model import TESTS
from scorelake.operators.frames import repartition_if_needed
from scorelake.sheets import routing
from scorelake.sheets.entities import clean_sheets
from scorelake.sheets.redelivery import diff_redeliveries
from scorelake.sources.tables import read_sheet_rows, read_workbook_archive
from scorelake.storage.files import write_parquet
from scorelake.storage.lake import Lake


def sheet_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's target entity and status: used, superseded or skipped."""
    return routing.build_routing_report(read_sheet_rows(spark, data_dir))


def header_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header with its standardized name and a name collision flag."""
    return routing.build_header_report(read_sheet_rows(spark, data_dir))


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's missing sheets and columns, with the policy that applies to each."""
    return routing.find_missing_columns(read_sheet_rows(spark, data_dir))


def silver_tests_typed(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the silver results from all result sheets, and return their declared columns."""
    lake = lake or Lake.scratch(spark)
    tests = clean_sheets(read_sheet_rows(spark, data_dir), [TESTS])[TESTS.name]
    silver_tests = write_parquet(tests.kept, lake.silver(TESTS.name))
    return silver_tests.select("workbook_id", "row_no", *TESTS.columns)


def workbook_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows in each sheet of a redelivered workbook."""
    return diff_redeliveries(read_sheet_rows(spark, data_dir))
