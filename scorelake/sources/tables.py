"""Readers for a directory of delivered Parquet tables, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.model import ENTITIES, Entity
from scorelake.operators.cleanse import nan_to_null

WORKBOOKS_SCHEMA = (
    "workbook_id bigint, file_name string, received_at timestamp_ntz, content binary"
)
SHEET_ROWS_SCHEMA = (
    "workbook_id bigint, file_name string, received_at timestamp_ntz, sheet_index int, "
    "sheet_name string, row_no bigint, headers array<string>, cells array<string>"
)
RUN_LEDGER_SCHEMA = (
    "run_id string, stage string, status string, row_count bigint, error_message string, "
    "created_at timestamp_ntz"
)


def get_raw_schema(entity: Entity) -> str:
    """Return an entity's raw DDL schema: ``row_id`` and ``received_at``, then its data columns."""
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in entity.columns.items()
    )
    return f"row_id bigint, received_at timestamp_ntz, {columns_ddl}"


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the typed but uncleaned rows of an entity, converting NaN to null."""
    path = f"{data_dir}/raw_{entity.name}.parquet"
    return nan_to_null(spark.read.schema(get_raw_schema(entity)).parquet(path))


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all six raw tables, keyed by entity name."""
    return {entity.name: read_raw(spark, data_dir, entity) for entity in ENTITIES}


def read_workbook_archive(
    spark: SparkSession, data_dir: str, table: str = "workbooks"
) -> DataFrame:
    """Read an archive of delivered files: one row per workbook, with its binary content."""
    return spark.read.schema(WORKBOOKS_SCHEMA).parquet(f"{data_dir}/{table}.parquet")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously ingested sheet rows using the bronze table schema."""
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )


def read_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stage outcomes of earlier runs."""
    return spark.read.schema(RUN_LEDGER_SCHEMA).parquet(
        f"{data_dir}/run_ledger.parquet"
    )
