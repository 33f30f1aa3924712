"""Audit queries over a directory of source tables, and reports on its run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scorelake.audit import monitoring
from scorelake.audit.ledger import (
    FIRST_RUN_ID,
    QUALITY_STAGE,
    SILVER_STAGE,
    AuditLedger,
)
from scorelake.audit.tables import QUALITY_CHECK_RESULTS, RULE_VIOLATIONS, AuditTable
from scorelake.cleaning import reconcile_row_counts, clean_tables
from scorelake.model import ENTITIES, GRADING_GROUPS, REPORTING_DATE
from scorelake.quality import rules
from scorelake.sources.tables import read_all_raw, read_run_ledger
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import materialize
from scorelake.warehouse.adhoc import read_counted_facts
from scorelake.warehouse.star import FACT_COUNT, FACT_TEST_RESULTS


def _write_audit_records(lake: Lake, table: AuditTable, df: DataFrame) -> DataFrame:
    table.create(lake)
    table.append(lake, FIRST_RUN_ID, df)
    return table.read(lake, FIRST_RUN_ID).drop("created_at")


def audit_stage_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reconcile silver row counts per entity and record the totals in the ledger."""
    with AuditLedger(lake or Lake.scratch(spark), FIRST_RUN_ID).stage(
        SILVER_STAGE
    ) as outcome:
        counts_df = materialize(reconcile_row_counts(read_all_raw(spark, data_dir)))
        outcome.count_split(
            *counts_df.agg(F.sum("record_count"), F.sum("invalid_count")).first()
        )
        outcome.row_count = outcome.record_count
    return counts_df.select(
        lit(FIRST_RUN_ID).alias("run_id"), lit(SILVER_STAGE).alias("stage"), "*"
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's final status and the stage to resume from."""
    return monitoring.summarize_runs(read_run_ledger(spark, data_dir))


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt, failure, recovery and row counts and the top error per stage and month."""
    return monitoring.monthly_reliability(read_run_ledger(spark, data_dir))


def stage_time_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with no gold outcome within three minutes of silver completing."""
    return monitoring.find_slow_runs(read_run_ledger(spark, data_dir))
