"""Incremental student loads: current dimension, version history and pending results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from scorelake.model import TESTS
from scorelake.operators.cleanse import deduplicate_rows, nan_to_null, split_valid_rows
from scorelake.operators.frames import all_not_null
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import (
    max_before,
    min_after,
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from scorelake.sources.tables import get_raw_schema
from scorelake.storage.commits import (
    CURRENT,
    KeyedTable,
    SnapshotTable,
    partition_by_hash,
)
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import materialize, temporary
from scorelake.warehouse.results import ARRIVAL_ORDER

_ATTRIBUTES = ("student_name", "school_id", "birth_year")


def current_students_table(lake: Lake) -> KeyedTable:
    """Return the dimension with one current row and a stable surrogate key per student."""
    schema = (
        "student_id string, student_key bigint, student_name string, school_id string, "
        "birth_year int, first_seen_at timestamp_ntz, updated_at timestamp_ntz, row_id bigint"
    )
    path = lake.gold("dim_student_current")
    partitioning = partition_by_hash("student_id", lake.key_buckets)
    return KeyedTable(
        lake.spark, path, schema, ["student_id"], partitioning, "student_key"
    )


def upsert_students(lake: Lake, batch_df: DataFrame, run_id: str) -> None:
    """Upsert a batch of students; quarantine rows with a missing id.

    New students get the next surrogate keys, ordered by their first row id. An older record never
    overwrites a newer one, so a batch can safely be replayed at any time.
    """
    valid_df, rejected_df = split_valid_rows(batch_df, ["student_id"])
    table = current_students_table(lake)
    first_key = table.next_key()
    lake.quarantine("students_without_id").replace(run_id, rejected_df)
    with temporary(lake.spark, _changed_students(valid_df, table)) as changes_df:
        is_new = col("student_key").isNull()
        inserts_df = with_row_number(
            changes_df.filter(is_new), ["first_row_id"], "student_key", start=first_key
        )
        table.commit(changes_df.filter(~is_new).unionByName(inserts_df))


def _changed_students(students_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return new and changed students. New students have a null surrogate key."""
    latest = struct("updated_at", "row_id", *_ATTRIBUTES).alias("latest")
    incoming_df = (
        students_df.withColumnRenamed("received_at", "updated_at")
        .groupBy("student_id")
        .agg(
            F.max(latest).alias("latest"),
            F.min("updated_at").alias("first_seen_at"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    merged = struct(
        col(f"{CURRENT}.student_key"),
        least("first_seen_at", f"{CURRENT}.first_seen_at").alias("first_seen_at"),
        greatest("latest", f"{CURRENT}.latest").alias("latest"),
    )
    return (
        table.with_current(incoming_df, "student_key", "first_seen_at", latest)
        .withColumn("merged", merged)
        .filter(~col("merged").eqNullSafe(col(CURRENT)))
        .select("student_id", "first_row_id", "merged.*", "merged.latest.*")
        .drop("latest")
    )


def build_student_versions(students_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each student's attributes, with validity intervals.

    Timestamp ties resolve to the highest row id. A record starts a new version if it differs from
    the previous one, even if it reverts to earlier values.
    """
    partition_by = ["student_id"]
    order_by = ["received_at"]
    states_df = materialize(
        students_df.filter(all_not_null(*partition_by))
        .groupBy(*partition_by, *order_by)
        .agg(max_by(struct(*_ATTRIBUTES), "row_id").alias("state"))
    )
    previous = max_before(struct(*order_by, "state"))
    changes_df = materialize(
        with_running_aggregates(
            states_df, partition_by, order_by, {"previous": previous}
        )
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .drop("previous")
    )
    aggregates = {
        "earlier": sum_before(lit(1)),
        "valid_to": min_after(col("received_at")),
    }
    return with_running_aggregates(
        changes_df, partition_by, order_by, aggregates
    ).select(
        *partition_by,
        (col("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        col("received_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def pending_results_table(lake: Lake) -> SnapshotTable:
    """Return the table of results whose student record has not arrived yet."""
    return SnapshotTable(
        lake.spark, lake.silver("pending_results"), get_raw_schema(TESTS)
    )


def link_pending_results(
    lake: Lake, results_df: DataFrame, students_df: DataFrame
) -> DataFrame:
    """Return results that arrived before their student's first record, marked linked or pending.

    Previously pending results are retried along with ``results_df``, and those still unmatched
    overwrite the pending table. ``students_df`` must contain all student records received so far.
    """
    table = pending_results_table(lake)
    pending_df = table.read()
    incoming_df = nan_to_null(results_df).select(*pending_df.columns)
    candidates_df = deduplicate_rows(pending_df.unionByName(incoming_df), sift=True)
    first_seen_df = students_df.groupBy("student_id").agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("listing")
    )
    linked_at = col("listing.received_at")
    early_results_df = materialize(
        lookup(
            candidates_df.filter(all_not_null("student_id")),
            first_seen_df,
            ["student_id"],
        ).filter(linked_at.isNull() | (linked_at > col("received_at")))
    )
    table.commit(early_results_df.filter(linked_at.isNull()))
    return early_results_df.select(
        "row_id",
        "student_id",
        "received_at",
        when(linked_at.isNull(), "pending").otherwise("linked").alias("status"),
        col("listing.row_id").alias("student_row_id"),
        linked_at.alias("linked_at"),
        date_diff(linked_at.cast("date"), col("received_at").cast("date")).alias(
            "wait_days"
        ),
    )
