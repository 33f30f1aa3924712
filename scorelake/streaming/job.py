"""Shared streaming utilities: file sources, checkpointing and on-disk state storage."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorelake.functions.digests import row_digest
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import is_local, temporary

# Limit the micro-batch size so that a large backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Unbounded deduplication state would outgrow the heap, so store it in RocksDB.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. Each start runs ``prepare``, then resumes from the checkpoint."""

    lake: Lake
    name: str
    writer: DataStreamWriter
    prepare: Callable[[], None] | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new files at the given trigger interval until stopped."""
        return self._start(self.writer.trigger(processingTime=interval))

    def drain(self) -> None:
        """Process all currently available files, then stop."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.prepare:
            self.prepare()
        spark = self.lake.spark
        settings = dict(_STATE_STORE_SETTINGS)
        if is_local(spark):
            # Streams cannot coalesce shuffle partitions, and each partition has its own state store.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _start_lock, _apply_default_settings(spark, settings):
            return writer.start(
                checkpointLocation=self.lake.stream_checkpoint(self.name)
            )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, which a query copies at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_file_stream(
    spark: SparkSession, source_dir: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a directory recursively as a file stream with the given schema."""
    return spark.readStream.load(
        source_dir,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
        # By default Spark ignores a file that arrives with a modification time over a week old.
        maxFileAge="36500d",
    )


def get_batch_files(lake: Lake, stream_name: str, batch_id: int) -> DataFrame:
    """Return the ``uri`` of each file in a micro-batch, from the file source's metadata log."""
    log_glob = f"{lake.stream_checkpoint(stream_name)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries = lake.spark.read.schema("path string, batchId bigint").json(log_glob)
    return entries.filter(entries.batchId == batch_id).select(entries.path.alias("uri"))


def deduplicate_stream(stream_df: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate a stream on the given columns across all micro-batches.

    There is no watermark, so late data is never dropped. The state holds a digest per distinct row.
    """
    hashed_df = stream_df.withColumn("_digest", row_digest(stream_df, columns))
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def merge_batches(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``merge_fn`` with each micro-batch and its id.

    The batch is materialized first, so ``merge_fn`` can read it repeatedly without accessing the
    state store. It is read in the main session, where adaptive query execution handles skew.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary(spark, batch_df) as materialized_df:
            merge_fn(materialized_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
