"""Incremental batch loads of results. Every load is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from scorelake.audit.ledger import AuditLedger, StageOutcome
from scorelake.functions.dates import parse_day_first
from scorelake.model import LEVEL_ID, TESTS
from scorelake.operators.cleanse import deduplicate_rows, nan_to_null, split_valid_rows
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import with_row_number
from scorelake.operators.sieve import DuplicateKeyBloomFilter
from scorelake.session import run_concurrently
from scorelake.sources.tables import get_raw_schema
from scorelake.storage.commits import (
    CURRENT,
    AppendTable,
    KeyedTable,
    partition_by_month,
)
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import materialize, scratch_scope, temporary
from scorelake.warehouse.results import with_exam_date

APPEND_STAGE = "results_append"
SITTING_KEY = ["student_id", "assessment_type", "exam_date"]


def appended_results(lake: Lake) -> AppendTable:
    """Return the table of all distinct results, with surrogate keys assigned at load time."""
    schema = f"result_key bigint, load_year int, {get_raw_schema(TESTS)}"
    partitioning = partition_by_month(parse_day_first(col("assessment_date")))
    return AppendTable(
        lake.spark, lake.gold("appended_results"), schema, partitioning, "result_key"
    )


def append_results(
    lake: Lake, batch_df: DataFrame, load_year: int, run_id: str
) -> StageOutcome:
    """Append results not yet in the table, continuing its key sequence, and audit the load.

    Deduplication reads only the partitions for the batch's exam months. It shuffles short hashes
    of the existing and incoming rows, and compares full rows only for duplicate candidates.

    The batch is materialized once, as it may be a small slice of a backlog that is costly to scan.
    """
    with AuditLedger(lake, run_id).stage(APPEND_STAGE) as outcome:
        table = appended_results(lake)
        data_columns = list(TESTS.columns)
        typed_columns = (
            col(name).cast(data_type) for name, data_type in TESTS.columns.items()
        )
        first_key = table.next_key()
        with scratch_scope(lake.spark):
            incoming_df = materialize(
                nan_to_null(batch_df).select("row_id", "received_at", *typed_columns)
            )
            existing_df = table.read(near=incoming_df).select(*data_columns)
            bloom_filter = DuplicateKeyBloomFilter(
                data_columns, incoming_df, existing_df
            )
            candidates_df = bloom_filter.others(incoming_df)
            existing_candidates_df = bloom_filter.others(existing_df)
            unmatched_df = deduplicate_rows(
                lookup(
                    candidates_df,
                    existing_candidates_df,
                    data_columns,
                    "anti",
                    match_nulls=True,
                )
            )
            new_df = materialize(
                bloom_filter.single(incoming_df).unionByName(unmatched_df)
            )
            keyed_df = with_row_number(
                new_df, ["row_id"], "result_key", start=first_key
            )
            table.commit(keyed_df.withColumn("load_year", lit(load_year)))
        # Keys are contiguous, and the commit has already read the max key from the written files.
        outcome.row_count = table.next_key() - first_key
    return outcome


def current_results(lake: Lake) -> KeyedTable:
    """Return the table with one current result per student, assessment and exam date."""
    schema = (
        "student_id string, assessment_type string, exam_date date, "
        f"row_id bigint, {LEVEL_ID} string, standard_score double, "
        "first_score double, corrected boolean, updated_at timestamp_ntz, "
        "first_received_at timestamp_ntz, first_row_id bigint"
    )
    partitioning = partition_by_month(col("exam_date"))
    return KeyedTable(
        lake.spark, lake.gold("current_results"), schema, SITTING_KEY, partitioning
    )


def merge_corrections(lake: Lake, batch_df: DataFrame, run_id: str) -> None:
    """Upsert a batch of results on `SITTING_KEY`; quarantine rows with an incomplete key.

    Each exam sitting tracks its latest and earliest record by arrival time, regardless of batch
    order. Only new or changed sittings are written.
    """
    with temporary(lake.spark, with_exam_date(batch_df)) as dated_df:
        valid_df, rejected_df = split_valid_rows(dated_df, SITTING_KEY)
        table = current_results(lake)
        run_concurrently(
            lake.spark,
            lambda: table.commit(_changed_sittings(valid_df, table)),
            lambda: lake.quarantine("results_without_sitting").replace(
                run_id, rejected_df
            ),
        )


def _changed_sittings(rows: DataFrame, table: KeyedTable) -> DataFrame:
    latest = struct("updated_at", "row_id", LEVEL_ID, "standard_score").alias("latest")
    earliest = struct("first_received_at", "first_row_id", "first_score").alias(
        "earliest"
    )
    target_columns = {
        "updated_at": col("received_at"),
        "first_received_at": col("received_at"),
        "first_row_id": col("row_id"),
        "first_score": col("standard_score"),
    }
    incoming_df = rows.withColumns(target_columns).select(
        *SITTING_KEY, latest, earliest
    )
    aggregates = F.max("latest").alias("latest"), F.min("earliest").alias("earliest")
    merged = struct(
        greatest("latest", f"{CURRENT}.latest").alias("latest"),
        least("earliest", f"{CURRENT}.earliest").alias("earliest"),
    )
    return (
        table.with_current(incoming_df, latest, earliest, combine=aggregates)
        .withColumn("merged", merged)
        .filter(~col("merged").eqNullSafe(col(CURRENT)))
        .select(*SITTING_KEY, "merged.latest.*", "merged.earliest.*")
        .withColumn("corrected", ~col("standard_score").eqNullSafe(col("first_score")))
    )
