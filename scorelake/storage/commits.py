"""Parquet tables stored as numbered commit directories, one per batch.

Readers only see completed commits, so an interrupted load leaves the table unchanged. A batch
writes only its own rows. Each commit is partitioned, for example by exam month, and a batch reads
only the partitions that its rows belong to.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    max_by,
    month,
    pmod,
    struct,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from scorelake.functions.names import column
from scorelake.operators.frames import create_empty_df
from scorelake.operators.joins import lookup
from scorelake.operators.sieve import DuplicateKeyBloomFilter
from scorelake.storage import files

CURRENT = "current"

_COMMIT_NO = "commit_no"
_PARTITION_COLUMN = "part"


def partition_by_month(date_column: Column) -> Column:
    """Return a ``yyyyMM`` integer partition value, or 0 for a null date."""
    return zeroifnull(100 * year(date_column) + month(date_column))


def partition_by_hash(key: str, num_buckets: int) -> Column:
    """Hash ``key`` into one of ``num_buckets`` partitions."""
    return pmod(xxhash64(key), num_buckets)


class AppendTable:
    """An append-only table. Supports one writer at a time.

    ``part`` is a non-negative integer partition expression; without it there is a single partition.
    ``numbered_by`` names a surrogate key column, whose high-water mark is recorded with each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column | None = None,
        numbered_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.part = part
        self.numbered_by = numbered_by

    def commit(self, df: DataFrame, commit_no: int | None = None) -> DataFrame:
        """Write ``df`` as the next commit, or as ``commit_no``, and return the committed rows.

        A completed commit is never rewritten. Streams pass their batch id as ``commit_no``, which
        makes replaying a batch after a crash idempotent.
        """
        if commit_no is None:
            commit_no = max(self._finished("commit"), default=-1) + 1
        commit_path = self._folder("commit", commit_no)
        if not files.is_write_complete(self.spark, commit_path):
            self._write(df, commit_path, commit_no)
        if self.numbered_by:
            files.touch(self.spark, f"{commit_path}/_next-key-{self.next_key()}")
        return self._scan([commit_path]).drop(_COMMIT_NO)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return all committed rows, optionally pruned to the partitions present in ``near``."""
        partition_paths = self._part_folders("commit", self._parts_of(near)).values()
        return self._scan(
            [path for paths in partition_paths for path in paths.values()]
        ).drop(_COMMIT_NO)

    def next_key(self) -> int:
        """Return the highest surrogate key plus one, or 1 for an empty table.

        Data is scanned only for commits whose writer stopped before recording the high-water mark.
        """
        markers = files.glob_paths(self.spark, f"{self.path}/commit-*/_next-key-*")
        last_marked_commit, key = max(
            map(_parse_path_numbers, markers), default=(-1, 1)
        )
        if unmarked_paths := [
            self._folder("commit", n)
            for n in self._finished("commit")
            if n > last_marked_commit
        ]:
            key = max(
                key,
                (
                    self._scan(unmarked_paths).agg(F.max(self.numbered_by)).first()[0]
                    or 0
                )
                + 1,
            )
        return key

    def _write(self, df: DataFrame, output_path: str, commit_no: int) -> None:
        typed_columns = [
            column(field.name).cast(field.dataType) for field in self.schema
        ]
        output_df = df.select(
            *typed_columns, lit(commit_no).cast("bigint").alias(_COMMIT_NO)
        )
        if self.part is None:
            output_df = output_df.withColumn(_PARTITION_COLUMN, lit(0))
        else:
            output_df = output_df.withColumn(_PARTITION_COLUMN, self.part).hint(
                "rebalance", _PARTITION_COLUMN
            )
        writer = files.get_compressed_writer(output_df).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(output_path, mode="overwrite", partitionBy=_PARTITION_COLUMN)

    def _scan(self, paths: list[str]) -> DataFrame:
        file_schema = StructType([*self.schema, StructField(_COMMIT_NO, LongType())])
        if not paths:
            return create_empty_df(self.spark, file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folder(self, prefix: str, commit_no: int) -> str:
        return f"{self.path}/{prefix}-{commit_no:010d}"

    def _finished(self, prefix: str) -> list[int]:
        markers = files.glob_paths(
            self.spark, f"{self.path}/{prefix}-*/{files.SUCCESS_MARKER}"
        )
        return [int(re.search(r"(\d+)/[^/]+$", marker)[1]) for marker in markers]

    def _parts_of(self, df: DataFrame | None) -> set[int] | None:
        if df is None or self.part is None:
            return None
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def _part_folders(
        self, prefix: str, partitions: Collection[int] | None
    ) -> dict[int, dict[int, str]]:
        """Return committed paths by partition, then commit number. ``None`` selects all partitions."""
        completed_commits = set(self._finished(prefix))
        paths = defaultdict(dict)
        partition_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        for path in files.glob_paths(
            self.spark, f"{self.path}/{prefix}-*/{_PARTITION_COLUMN}={partition_glob}"
        ):
            commit_no, partition = _parse_path_numbers(path)
            if commit_no in completed_commits:
                paths[partition][commit_no] = path
        return paths


def _parse_path_numbers(path: str) -> tuple[int, int]:
    """Return the numeric suffixes of the last two path segments."""
    first, second = re.search(r"(\d+)/\D+(\d+)$", path).groups()
    return int(first), int(second)


class SnapshotTable(AppendTable):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Return the rows of the latest commit."""
        paths = [
            self._folder("commit", commit_no)
            for commit_no in self._finished("commit")[-1:]
        ]
        return self._scan(paths).drop(_COMMIT_NO)


class KeyedTable(AppendTable):
    """A merge-on-read table in which each commit upserts rows by key.

    Keys must be unique within a commit, and a row's partition must be derived from its key. A
    partition with more than ``compact_after`` active directories is compacted into one, which limits
    the stale rows that readers have to scan. Other partitions are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        part: Column | None = None,
        numbered_by: str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema, part, numbered_by)
        self.keys = keys
        self.compact_after = compact_after

    def commit(self, df: DataFrame, commit_no: int | None = None) -> DataFrame:
        """Upsert rows, with the same guarantees as `AppendTable.commit`."""
        committed_rows = super().commit(df, commit_no)
        latest_commit = max(self._finished("commit"))
        written_paths = files.glob_paths(
            self.spark, f"{self._folder('commit', latest_commit)}/{_PARTITION_COLUMN}=*"
        )
        partition_paths = self._live_folders(
            [_parse_path_numbers(path)[1] for path in written_paths]
        ).values()
        if paths_to_compact := [
            path
            for paths in partition_paths
            if len(paths) > self.compact_after
            for path in paths
        ]:
            self._write(
                self._newest(self._scan(paths_to_compact)),
                self._folder("base", latest_commit),
                latest_commit,
            )
        return committed_rows

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally pruned to the partitions present in ``near``."""
        versions = self.read_versions(near)
        bloom_filter = DuplicateKeyBloomFilter(self.keys, versions)
        return (
            bloom_filter.single(versions)
            .drop(_COMMIT_NO)
            .union(self._newest(bloom_filter.others(versions)))
        )

    def read_versions(self, near: DataFrame | None = None) -> DataFrame:
        """Return the rows of `read` plus stale versions, using a scan without deduplication."""
        partition_paths = self._live_folders(self._parts_of(near))
        return self._scan(
            [path for paths in partition_paths.values() for path in paths]
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df``, whose key columns must determine the partition.

        A semi join is applied first, so that only the requested keys are aggregated.
        """
        versions = self.read_versions(near=keys_df)
        return self._newest(
            lookup(versions, keys_df, keys_df.columns, "semi", match_nulls=True)
        )

    def with_current(
        self,
        df: DataFrame,
        *value_columns: str | Column,
        combine: Sequence[Column] = (),
    ) -> DataFrame:
        """Add a ``current`` struct with each key's latest stored ``value_columns``; null for new keys.

        With ``combine``, input rows are first aggregated to one per key. It must provide an aggregate
        for each non-key column that leaves a single-row group unchanged. Only keys that may be
        duplicated or already stored are then shuffled, at the cost of scanning ``df`` several times.
        """
        current_columns = [*self.keys, struct(*value_columns).alias(CURRENT)]
        if not combine:
            existing_rows = self.read_matching(df.select(*self.keys)).select(
                *current_columns
            )
            return lookup(df, existing_rows, self.keys, match_nulls=True)

        df = df.withColumns(
            {k: column(k).cast(self.schema[k].dataType) for k in self.keys}
        )
        versions = self.read_versions(near=df)
        bloom_filter = DuplicateKeyBloomFilter(self.keys, df, versions)
        aggregated = bloom_filter.others(df).groupBy(*self.keys).agg(*combine)
        existing_rows = self._newest(bloom_filter.others(versions)).select(
            *current_columns
        )
        joined = lookup(aggregated, existing_rows, self.keys, match_nulls=True)
        return joined.unionByName(bloom_filter.single(df), allowMissingColumns=True)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention job to delete.

        The latest commit is always excluded, as a stream may still replay it.
        """
        active_paths = {
            path for paths in self._live_folders(None).values() for path in paths
        }
        latest_commit = max(self._finished("commit"), default=-1)
        return sorted(
            path
            for prefix in ("base", "commit")
            for paths in self._part_folders(prefix, None).values()
            for commit_no, path in paths.items()
            if path not in active_paths and commit_no < latest_commit
        )

    def _live_folders(self, partitions: Collection[int] | None) -> dict[int, list[str]]:
        base_paths, commit_paths = (
            self._part_folders(prefix, partitions) for prefix in ("base", "commit")
        )
        active_paths = {}
        for partition in {*base_paths, *commit_paths}:
            latest_base = max(base_paths[partition], default=-1)
            delta_paths = [
                path
                for commit_no, path in commit_paths[partition].items()
                if commit_no > latest_base
            ]
            active_paths[partition] = (
                [base_paths[partition][latest_base], *delta_paths]
                if base_paths[partition]
                else delta_paths
            )
        return active_paths

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            column(name) for name in self.schema.names if name not in self.keys
        ]
        latest_values = max_by(struct(*value_columns), _COMMIT_NO).alias("newest")
        latest_rows = (
            versions.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "newest.*")
        )
        return latest_rows.select(*map(column, self.schema.names))
