"""Row numbers and running aggregates that never sort a whole table or group in one task.

A plain window sends each group to a single task. Here the rows are first range-partitioned into
buckets of roughly equal size. Windows run within each bucket, and results are combined across
buckets using a summary of one or two rows per bucket, which stays small at any data volume.

Both operators scan their input more than once, so it should be materialized, or be deterministic
and cheap to derive from a materialized table.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from scorelake.functions.names import column
from scorelake.operators.frames import create_single_row_df
from scorelake.operators.joins import lookup

MAX_BUCKETS = 32_768
MIN_ROWS_PER_SLICE = 2_000
# Larger tables get more tasks than there are shuffle partitions, so that sorts stay in memory.
MAX_ROWS_PER_TASK = 1_000_000
# Integer sort keys are counted in ranges of 2^14 values. About sixteen ranges fill a bucket.
RANGE_BITS = 14
MAX_RANGES = 16 * MAX_BUCKETS

_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 20
_BUCKET_COLUMN = "_slice"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Slices:
    """Range buckets over a sort order (ascending, nulls first) with roughly equal row counts.

    The boundaries come from a bounded sample and are embedded in the plan as literals. A row's
    bucket is therefore stable across task retries, and a poor sample can cause skew but never
    incorrect results.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        count: int | None = None,
        ranges: Mapping[int | None, int] | None = None,
    ):
        """Split ``rows`` into ``count`` buckets; by default, a few per shuffle partition.

        If ``ranges`` from `_count_rows_per_range` is given, boundaries are aligned to those ranges.
        No rows are scanned in that case, and ``sizes`` holds the exact row count of each bucket.
        """
        self._spark = rows.sparkSession
        self._order = order_by
        self.sizes: dict[int, int] | None = None
        row_count = rows.count() if ranges is None else sum(ranges.values())
        partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
        if count is None:
            count = min(partitions * _BUCKETS_PER_TASK, row_count // MIN_ROWS_PER_SLICE)
        self.count = max(2, min(count, MAX_BUCKETS))
        self.tasks = max(2, min(self.count // _BUCKETS_PER_TASK, partitions))

        keys_df = rows.select(struct(*map(column, order_by)).alias("key"))
        self._key_type = keys_df.schema["key"].dataType
        if ranges is not None:
            merged_ranges = _merge_ranges(ranges, self.count - 1)
            self._cuts = [
                json.dumps({order_by[0]: range_start}) for range_start in merged_ranges
            ]
            self.sizes = dict(enumerate(merged_ranges.values(), start=1))
            return

        fraction = min(1.0, self.count * _SAMPLES_PER_BUCKET / max(row_count, 1))
        sorted_keys = sort_array(collect_list("key")).alias("keys")
        sample_df = keys_df.sample(fraction, seed=0).agg(sorted_keys)

        def get_boundary(index: Column) -> Column:
            key = get("keys", (index / self.count * F.size("keys")).cast("int"))
            return to_json(key, _TIMESTAMP_FORMAT_OPTIONS)

        boundaries = array_compact(
            transform(sequence(lit(1), lit(self.count - 1)), get_boundary)
        )
        self._cuts: list[str] = sample_df.select(boundaries).first()[0]

    def assign(self, rows: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
        """Add each row's zero-based bucket ID, using ``by`` if given or else the sort columns.

        This is a binary search over the boundaries. Each step is a separate projection, which Spark
        compiles; a loop in a higher-order function would be interpreted and much slower.
        """
        key = struct(*map(column, by or self._order))
        node = column(name)
        rows = rows.withColumn(name, lit(0))
        for height in reversed(range((self.count - 1).bit_length())):
            pivots = self._literal(self._cuts[2**height - 1 :: 2 ** (height + 1)])
            branch_bit = when(key >= get(pivots, node), 1).otherwise(0)
            rows = rows.withColumn(name, 2 * node + branch_bit)
        return rows

    def cut_points(self) -> DataFrame:
        """Return the bucket boundaries: the sort key values at which a new bucket starts."""
        return create_single_row_df(self._spark).select(
            inline(self._literal(self._cuts))
        )

    def _literal(self, boundaries: list[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._key_type),
            _TIMESTAMP_FORMAT_OPTIONS,
        )


def _count_rows_per_range(
    rows: DataFrame, order_by: Sequence[str]
) -> dict[int | None, int] | None:
    """Count the rows in each range of an integer sort key, keyed and sorted by range start.

    Returns None if the sort key is not a single int or bigint column, if there are too many ranges,
    or if a range has too many rows for one bucket.
    """
    if len(order_by) != 1 or dict(rows.dtypes).get(order_by[0]) not in (
        "int",
        "bigint",
    ):
        return None
    counts_df = rows.groupBy(
        shiftright(column(order_by[0]), RANGE_BITS).alias("range")
    ).count()
    counts_df = counts_df.select(shiftleft("range", RANGE_BITS), "count")
    sizes = dict(counts_df.limit(MAX_RANGES + 1).collect())
    max_size = max(sizes.values(), default=0)
    if len(sizes) > MAX_RANGES or max_size > MAX_ROWS_PER_TASK // _BUCKETS_PER_TASK:
        return None
    return {
        start: sizes[start]
        for start in sorted(sizes, key=lambda x: -math.inf if x is None else x)
    }


def _merge_ranges(
    ranges: Mapping[int | None, int], count: int
) -> dict[int | None, int]:
    """Merge adjacent ranges into at most ``count`` buckets with roughly equal row counts."""
    total_rows = sum(ranges.values())
    cumulative_rows = 0
    bucket_starts, bucket_sizes = {}, Counter()
    for range_start, size in ranges.items():
        bucket_start = bucket_starts.setdefault(
            cumulative_rows * count // total_rows, range_start
        )
        bucket_sizes[bucket_start] += size
        cumulative_rows += size
    return bucket_sizes


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    start: int = 1,
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a bigint column of consecutive row numbers in the given sort order.

    The numbers do not depend on the input partitioning. To number the result of joins with small
    tables, pass the joins as ``expand`` and the tie-breakers for a row's matches as ``then_by``.
    The shuffle then happens before the joins add columns and fan out the rows.

    For an integer sort key, one scan finds both the buckets and their sizes. Other sort keys, and
    very sparse integer keys, need a count, a sample and a third scan.
    """
    buckets = Slices(
        rows, order_by, ranges=_count_rows_per_range(expand(rows), order_by)
    )
    bucketed_df, sizes = buckets.assign(rows, _BUCKET_COLUMN), buckets.sizes
    if sizes is None:
        sizes = dict(
            expand(bucketed_df).groupBy(_BUCKET_COLUMN).count().collect()
        )  # At most MAX_BUCKETS rows.
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(buckets.count)), initial=start - 1)
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), _BUCKET_COLUMN)
    bucket_window = Window.partitionBy(_BUCKET_COLUMN).orderBy(
        *map(column, [*order_by, *then_by])
    )
    # Assigning buckets round-robin balances the tasks better than hash partitioning would.
    partitioned_df = expand(
        bucketed_df.repartitionById(buckets.tasks, col(_BUCKET_COLUMN))
    )
    return partitioned_df.withColumn(
        name, offset + F.row_number().over(bucket_window)
    ).drop(_BUCKET_COLUMN)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, each row of a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        """Return the window to aggregate over. Its frame only grows, so it runs in linear time."""
        sort_cols = [
            column(name).desc() if self.looks_ahead else column(name)
            for name in order_by
        ]
        window = Window.partitionBy(*map(column, partition_by)).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(near: Column, far: Column) -> Column:
    return zeroifnull(near) + zeroifnull(far)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows; a lag for a struct that starts with the sort key."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows; a lead when applied to the sort column."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, like a window, but split large groups across tasks.

    Null is an ordinary key value in ``group`` and sorts first in ``order_by``. If ``group`` is
    empty, all rows form one group.
    """
    buckets = Slices(rows, [*group, *order_by])
    partition_cols = [*group, _BUCKET_COLUMN]
    carry_cols = {name: f"_carried_{name}" for name in columns}

    # Only groups containing a boundary span buckets. Each boundary adds at most two summary rows.
    split_groups_df = broadcast(buckets.cut_points().select(*group))
    split_rows_df = (
        lookup(rows, split_groups_df, group, "semi", match_nulls=True)
        if group
        else rows
    )
    bucket_totals_df = (
        buckets.assign(split_rows_df, _BUCKET_COLUMN)
        .groupBy(*partition_cols)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
    )
    carry_df = bucket_totals_df.select(
        *partition_cols,
        *(
            spec.aggregate(col(name))
            .over(spec.window(group, [_BUCKET_COLUMN]))
            .alias(carry_cols[name])
            for name, spec in columns.items()
        ),
    )

    within_bucket_df = buckets.assign(rows, _BUCKET_COLUMN).withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.window(partition_cols, order_by))
            for name, spec in columns.items()
        }
    )
    return (
        lookup(within_bucket_df, broadcast(carry_df), partition_cols, match_nulls=True)
        .withColumns(
            {
                name: spec.merge(col(name), col(carry_cols[name]))
                for name, spec in columns.items()
            }
        )
        .drop(_BUCKET_COLUMN, *carry_cols.values())
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    name: str,
) -> DataFrame:
    """Keep the first ``count`` rows of each group, numbered from 1 in column ``name``.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every input partition before the shuffle, so no task receives all the rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= count)
