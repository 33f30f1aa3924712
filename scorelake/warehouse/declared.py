"""The warehouse tables with fixed columns and types, for tools that need a stable schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from scorelake.audit.tables import create_audit_tables
from scorelake.operators.frames import create_single_row_df, union_all
from scorelake.operators.profiling import compute_column_counts
from scorelake.session import map_concurrently
from scorelake.storage import catalog
from scorelake.storage.lake import Lake

DECLARED_TABLES = {
    "dim_student": "student_key bigint, student_id string, student_name string",
    "dim_teacher": "teacher_key bigint, teacher_id string, teacher_name string",
    "dim_school": "school_key bigint, school_id string, school_name string, municipality string",
    "fact_test_results": (
        "test_result_key bigint, student_key bigint, teacher_key bigint, school_key bigint, "
        "test_key bigint, exam_date date, score double"
    ),
}


def create_declared_tables(lake: Lake) -> None:
    """Create the declared and audit tables if they do not exist, preserving existing data.

    The declared table names collide with those of the gold stage, so use a separate lake.
    """
    for table, schema in DECLARED_TABLES.items():
        catalog.create_table(lake, table, lake.gold(table), schema)
    create_audit_tables(lake)


def load_declared_tables(lake: Lake, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given declared tables, matching columns by name and dropping undeclared ones."""

    def load_table(table: str) -> None:
        conformed_df = tables[table].to(catalog.read_table(lake, table).schema)
        conformed_df.write.insertInto(
            catalog.get_qualified_table_name(lake, table), overwrite=True
        )

    map_concurrently(lake.spark, load_table, tables)


def describe_declared_tables(lake: Lake) -> DataFrame:
    """Return catalog metadata and row, non-null and distinct counts for each declared column."""

    def describe_table(table: str) -> DataFrame:
        df = catalog.read_table(lake, table)
        column_structs = (
            struct(lit(name), lit(position), lit(data_type))
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        metadata_df = create_single_row_df(lake.spark, table_name=table).select(
            "*",
            inline(array(*column_structs)).alias(
                "column_name", "column_no", "data_type"
            ),
        )
        return metadata_df.join(compute_column_counts(df), "column_name").select(
            *metadata_df.columns,
            "row_count",
            (col("row_count") - col("null_count")).alias("filled_count"),
            "distinct_count",
        )

    return union_all(map(describe_table, DECLARED_TABLES))
