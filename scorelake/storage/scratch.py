"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from scorelake.storage.files import get_fs_and_path, qualify_path, write_parquet

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scoped_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, a local session falls back to a temporary directory. A cluster session
    raises, because its executors cannot access the driver's local file system.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorelake-"))
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory that is deleted when its `scratch_scope` or the application ends."""
    path = generate_scratch_path(spark, prefix)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. Do not read them later."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in created_dirs:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write rows to a scratch directory and read them back for reuse, truncating their lineage.

    Unlike a checkpoint, the written table supports column pruning and has accurate size statistics,
    which let Spark decide whether to broadcast it. See `create_scratch_dir` for its lifetime.
    """
    return write_parquet(
        rows, create_scratch_dir(rows.sparkSession, "step"), *partition_by
    )


def step_store(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for iterative jobs that keeps only the last two steps."""
    scratch_dirs = cycle(
        [create_scratch_dir(spark, "step"), create_scratch_dir(spark, "step")]
    )
    return lambda rows: write_parquet(rows, next(scratch_dirs))


@contextmanager
def bucketed(rows: DataFrame, keys: Sequence[str], buckets: int) -> Iterator[DataFrame]:
    """Yield rows as a temporary bucketed table, so joins on ``keys`` do not shuffle them."""
    spark = rows.sparkSession
    table = f"scorelake_step_{uuid.uuid4().hex}"
    path = qualify_path(spark, generate_scratch_path(spark, "step"))
    fs, hadoop_path = get_fs_and_path(spark, path)
    writer = (
        rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    try:
        writer.saveAsTable(table, "parquet", path=path)
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        fs.delete(hadoop_path, True)


@contextmanager
def temporary(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows and delete the files on exit, for jobs that process many batches.

    The rows are read back through ``spark``, which need not be the session they came from.
    """
    path = generate_scratch_path(spark, "step")
    fs, hadoop_path = get_fs_and_path(spark, path)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs.delete(hadoop_path, True)
