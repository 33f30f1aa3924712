"""Register a lake's Parquet directories as catalog tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorelake.storage import files
from scorelake.storage.lake import Lake


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_location_clause(lake: Lake, path: str) -> str:
    escaped = (
        files.qualify_path(lake.spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


def get_qualified_table_name(lake: Lake, table: str) -> str:
    """Return the quoted, database-qualified name of a lake table."""
    return f"{_quote_identifier(lake.database)}.{_quote_identifier(table)}"


def create_database(lake: Lake) -> None:
    """Create the lake's database if it does not exist."""
    location = _build_location_clause(lake, lake.gold(""))
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(lake.database)} {location}"
    )


def create_table(
    lake: Lake, table: str, path: str, columns_ddl: str | None = None
) -> None:
    """Create an external table if it does not exist. Without ``columns_ddl``, the schema is inferred."""
    create_database(lake)
    files.make_dirs(lake.spark, path)
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {get_qualified_table_name(lake, table)} {f'({columns_ddl})' if columns_ddl else ''} "
        f"USING parquet {_build_location_clause(lake, path)}"
    )


class TableLocation(NamedTuple):
    """A table's path and schema, with an optional partition column and per-partition locations."""

    path: str
    schema: StructType
    split_by: str | None = None
    folders: Mapping[int, str] | None = None


def set_table_locations(lake: Lake, tables: Mapping[str, TableLocation]) -> None:
    """Point each named catalog table at its new location.

    All tables are first registered under staging names, so the final swap is only a drop and
    rename. Data at the previous locations is left untouched.
    """
    create_database(lake)
    sql = lake.spark.sql
    staging_names = {
        table: get_qualified_table_name(lake, f"{table}__next") for table in tables
    }
    for table, (path, schema, partition_column, partition_paths) in tables.items():
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        columns_ddl = schema.toNullable().toDDL()
        location = _build_location_clause(lake, path)
        sql(f"DROP TABLE IF EXISTS {staging_names[table]}")
        sql(
            f"CREATE TABLE {staging_names[table]} ({columns_ddl}) USING parquet {partition_clause} {location}"
        )
        if partition_paths:
            partition_specs = (
                f"PARTITION ({partition_column} = {value}) {_build_location_clause(lake, partition_paths[value])}"
                for value in partition_paths
            )
            sql(f"ALTER TABLE {staging_names[table]} ADD {' '.join(partition_specs)}")
        elif partition_column and partition_paths is None:
            sql(f"ALTER TABLE {staging_names[table]} RECOVER PARTITIONS")
    for table in tables:
        sql(f"DROP TABLE IF EXISTS {get_qualified_table_name(lake, table)}")
        sql(
            f"ALTER TABLE {staging_names[table]} RENAME TO {get_qualified_table_name(lake, table)}"
        )


def refresh_table(lake: Lake, table: str) -> None:
    """Refresh a table, if it is registered, so that queries see newly added files."""
    if lake.spark.catalog.tableExists(get_qualified_table_name(lake, table)):
        lake.spark.catalog.refreshTable(get_qualified_table_name(lake, table))


def read_table(lake: Lake, table: str) -> DataFrame:
    """Read one of the lake's tables through the catalog."""
    return lake.spark.table(get_qualified_table_name(lake, table))
