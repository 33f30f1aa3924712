"""Append-only audit tables. Every row includes its run id and write timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from scorelake.operators.frames import create_empty_df
from scorelake.storage import catalog, files
from scorelake.storage.lake import Lake


@dataclass(frozen=True)
class AuditTable:
    """An audit table's name and the DDL for its columns between run_id and created_at."""

    name: str
    columns: str

    @property
    def schema(self) -> str:
        """The full table schema as a DDL string."""
        return f"run_id string, {self.columns}, created_at timestamp"

    def create(self, lake: Lake) -> None:
        """Register the table in the catalog if it does not exist, preserving existing data."""
        ddl = f"{self.schema} DEFAULT current_timestamp()"
        catalog.create_table(lake, self.name, lake.audit(self.name), ddl)

    def append(self, lake: Lake, run_id: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Creates the table directory if needed."""
        audit_df = df.withColumns(
            {"run_id": lit(run_id), "created_at": current_timestamp()}
        )
        conformed_df = audit_df.to(StructType.fromDDL(self.schema))
        conformed_df.write.parquet(lake.audit(self.name), mode="append")
        catalog.refresh_table(lake, self.name)

    def read(self, lake: Lake, run_id: str | None = None) -> DataFrame:
        """Return rows for one run or all runs, or an empty DataFrame if none were written yet."""
        if not files.exists(lake.spark, lake.audit(self.name)):
            return create_empty_df(lake.spark, StructType.fromDDL(self.schema))
        df = lake.spark.read.schema(self.schema).parquet(lake.audit(self.name))
        return df if run_id is None else df.filter(col("run_id") == run_id)


RUNS = AuditTable(
    "audit_pipeline_runs",
    "stage string, status string, record_count bigint, row_count bigint, valid_count bigint, "
    "invalid_count bigint, error_message string",
)
QUALITY_CHECK_RESULTS = AuditTable(
    "audit_data_quality",
    "dataset string, check_type string, status string, failed_records bigint",
)
RULE_VIOLATIONS = AuditTable(
    "audit_dq_violations",
    "stage string, entity string, rule_type string, column_name string, violation_count bigint",
)


def create_audit_tables(lake: Lake) -> None:
    """Register all three audit tables in the catalog if they do not exist."""
    for table in (RUNS, QUALITY_CHECK_RESULTS, RULE_VIOLATIONS):
        table.create(lake)
