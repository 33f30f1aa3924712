"""Sessionize a stream of ledger records into executions per run id.

A session window would require a watermark, which drops late records. Instead, each batch is
merged with the stored executions of the affected runs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    window,
)

from scorelake.audit.ledger import FAILED, GOLD_STAGE, SUCCESS
from scorelake.sources.tables import RUN_LEDGER_SCHEMA
from scorelake.storage.commits import KeyedTable, partition_by_hash
from scorelake.storage.lake import Lake
from scorelake.streaming.job import (
    StreamJob,
    deduplicate_stream,
    merge_batches,
    read_file_stream,
)

SESSION_GAP = timedelta(minutes=30)

_KEY = ["run_id", "first_record_at"]
_SCHEMA = (
    "run_id string, first_record_at timestamp_ntz, last_record_at timestamp_ntz, "
    "record_count bigint, failure_count bigint, reached_gold boolean"
)


def _get_executions_table(lake: Lake) -> KeyedTable:
    partition = partition_by_hash("run_id", lake.key_buckets)
    return KeyedTable(
        lake.spark, lake.audit("run_executions"), _SCHEMA, _KEY, partition
    )


def _is_not_tombstone() -> Column:
    """Return a filter excluding tombstones: key-only rows of executions merged into another."""
    return col("record_count").isNotNull()


def read_executions(lake: Lake) -> DataFrame:
    """Return one row per execution, including those that may still be in progress."""
    return _get_executions_table(lake).read().filter(_is_not_tombstone())


def track_executions(
    lake: Lake, source_dir: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Return a job that upserts executions: sessions of a run's records at most ``gap`` apart."""

    def upsert_batch(records: DataFrame, batch_id: int) -> None:
        table = _get_executions_table(lake)
        existing_df = table.read_matching(records.select("run_id").distinct()).filter(
            _is_not_tombstone()
        )
        table.commit(
            _merge_intervals(existing_df, _aggregate_intervals(records, gap), gap),
            batch_id,
        )

    records = read_file_stream(lake.spark, source_dir, RUN_LEDGER_SCHEMA)
    writer = merge_batches(deduplicate_stream(records, records.columns), upsert_batch)
    return StreamJob(lake, "run_executions", writer)


def _aggregate_intervals(records: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate records by run and tumbling window of length ``gap``.

    Records in the same window are never more than ``gap`` apart. Later steps process only one or
    two rows per run and window, regardless of the record count.
    """
    time_window = window("created_at", f"{gap.total_seconds()} seconds")
    is_gold_success = (col("stage") == GOLD_STAGE) & (col("status") == SUCCESS)
    return (
        records.groupBy("run_id", time_window)
        .agg(
            F.min("created_at").alias("first_record_at"),
            F.max("created_at").alias("last_record_at"),
            count("*").alias("record_count"),
            count_if(col("status") == FAILED).alias("failure_count"),
            bool_or(is_gold_success).alias("reached_gold"),
        )
        .drop("window")
    )


def _merge_intervals(
    existing_df: DataFrame, new_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge intervals into executions, adding tombstones for superseded execution keys."""
    run_window = Window.partitionBy("run_id").orderBy("first_record_at")
    max_prior_end = F.max("last_record_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = col("first_record_at")
    sessionized_df = (
        existing_df.withColumn("is_stored", lit(True))
        .unionByName(new_df, allowMissingColumns=True)
        .withColumn(
            "continues",
            coalesce(interval_start <= max_prior_end + lit(gap), lit(False)),
        )
        .withColumn(
            "start", F.max(when(~col("continues"), interval_start)).over(run_window)
        )
    )
    executions = sessionized_df.groupBy(
        "run_id", col("start").alias("first_record_at")
    ).agg(
        F.max("last_record_at").alias("last_record_at"),
        F.sum("record_count").alias("record_count"),
        F.sum("failure_count").alias("failure_count"),
        bool_or("reached_gold").alias("reached_gold"),
    )
    tombstones = sessionized_df.filter(
        col("is_stored") & (interval_start != col("start"))
    ).select(*_KEY)
    return executions.unionByName(tombstones, allowMissingColumns=True)
