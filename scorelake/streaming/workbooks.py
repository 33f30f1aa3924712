"""Exactly-once streaming ingestion of workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorelake.operators.joins import lookup
from scorelake.sources.folders import with_content
from scorelake.sources.tables import SHEET_ROWS_SCHEMA
from scorelake.sources.workbooks import (
    BINARY_FILE_SCHEMA,
    decode_rows,
    describe_files,
    describe_uris,
    list_workbooks,
)
from scorelake.storage.commits import AppendTable
from scorelake.storage.lake import Lake
from scorelake.storage.landing import Landing, problem
from scorelake.storage.scratch import scratch_scope
from scorelake.streaming.job import StreamJob, get_batch_files, read_file_stream

_STREAM = "land_workbooks"
# Matches the hidden paths that Spark's file source ignores.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_(?!metadata|common_metadata)[^/=]*(?:/|\z))"


def _get_sheet_rows_table(lake: Lake) -> AppendTable:
    return AppendTable(
        lake.spark, lake.bronze("streamed_sheet_rows"), SHEET_ROWS_SCHEMA
    )


def _get_unreadable_files_table(lake: Lake) -> AppendTable:
    schema = "workbook_id bigint, file_name string, path string, length bigint, problem string"
    return AppendTable(lake.spark, lake.bronze("streamed_unreadable_files"), schema)


def _get_hidden_files_landing(lake: Lake) -> Landing:
    return Landing(lake.spark, lake.bronze("streamed_hidden_sheet_rows"))


def read_landed_rows(lake: Lake) -> DataFrame:
    """Return the bronze rows of the streamed workbooks."""
    return (
        _get_sheet_rows_table(lake)
        .read()
        .unionByName(_get_hidden_files_landing(lake).rows())
    )


def read_unreadable_files(lake: Lake) -> DataFrame:
    """Return the streamed files that produced no rows, with the reason in ``problem``."""
    return (
        _get_unreadable_files_table(lake)
        .read()
        .unionByName(_get_hidden_files_landing(lake).unreadable().drop("received_at"))
    )


def land_workbooks(lake: Lake, source_dir: str) -> StreamJob:
    """Return a job that appends sheet rows from ``source_dir`` and records unreadable files.

    Each batch processes only its own files. Spark ignores files and directories whose names start
    with a dot or an underscore, so those are ingested separately each time the stream starts.
    """

    def process_batch(workbooks: DataFrame, batch_id: int) -> None:
        sheet_rows = _get_sheet_rows_table(lake).commit(
            decode_rows(workbooks), batch_id
        )
        # Empty files appear in the source log but have no row in the batch DataFrame.
        batch_files = describe_uris(
            get_batch_files(lake, _STREAM, batch_id), source_dir
        )
        failed_files = batch_files.join(
            sheet_rows.filter(col("row_no") == 0), "workbook_id", "anti"
        )
        failed_with_size = lookup(
            failed_files, workbooks.select("path", "length"), ["path"]
        ).fillna({"length": 0})
        _get_unreadable_files_table(lake).commit(
            failed_with_size.withColumn("problem", problem()), batch_id
        )

    def ingest_hidden_files() -> None:
        with scratch_scope(lake.spark):
            hidden_files = list_workbooks(lake.spark, source_dir).filter(
                col("path").rlike(_HIDDEN_PATH_PATTERN)
            )
            landing = _get_hidden_files_landing(lake)
            ingested_files = landing.manifest().select(*hidden_files.columns)
            new_files = hidden_files.join(ingested_files, "path", "anti")
            if not new_files.isEmpty():
                landing.load(
                    ingested_files.union(new_files),
                    lambda files: decode_rows(with_content(files, source_dir)),
                )

    stream_df = read_file_stream(
        lake.spark, source_dir, BINARY_FILE_SCHEMA, "binaryFile"
    )
    writer = describe_files(stream_df, source_dir).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(lake, _STREAM, writer, prepare=ingest_hidden_files)
