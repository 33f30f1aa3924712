"""Change detection between consecutive deliveries of the same file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, least, struct

from scorelake.operators.joins import lookup
from scorelake.operators.ordering import max_before, with_running_aggregates
from scorelake.sheets.routing import is_data_row
from scorelake.storage.scratch import materialize


def find_previous_versions(sheet_rows: DataFrame) -> DataFrame:
    """Pair each redelivered workbook with its immediately preceding version."""
    order_columns = ["received_at", "workbook_id"]
    versions = materialize(sheet_rows.select("file_name", *order_columns).distinct())
    return (
        with_running_aggregates(
            versions,
            ["file_name"],
            order_columns,
            {"previous": max_before(struct(*order_columns))},
        )
        .filter(col("previous").isNotNull())
        .select(
            "workbook_id", col("previous.workbook_id").alias("previous_workbook_id")
        )
    )


def diff_redeliveries(sheet_rows: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows in each sheet of a redelivered workbook.

    Sheets are compared as multisets: row order is ignored and duplicates count. Identical rows from
    both versions are counted in one aggregation, which avoids a many-to-many join.
    """
    pair_columns = ["workbook_id", "previous_workbook_id"]
    pair_members = materialize(
        find_previous_versions(sheet_rows).select(
            struct(*pair_columns).alias("pair"),
            explode(array(*pair_columns)).alias("workbook_id"),
        )
    )
    is_new_version = col("workbook_id") == col("pair.workbook_id")
    row_counts = (
        lookup(sheet_rows, pair_members, ["workbook_id"], "inner")
        .groupBy("pair", "sheet_name", "headers", "cells")
        .agg(
            count_if(is_data_row() & is_new_version).alias("in_new"),
            count_if(is_data_row() & ~is_new_version).alias("in_old"),
        )
    )
    unchanged_count = least("in_new", "in_old")
    return row_counts.groupBy(
        "pair.workbook_id", "sheet_name", "pair.previous_workbook_id"
    ).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(col("in_new") - unchanged_count).alias("added_rows"),
        F.sum(col("in_old") - unchanged_count).alias("removed_rows"),
    )
