"""Tests that row numbers and running aggregates match window functions while avoiding skew."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scorelake.operators import ordering
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import (
    Slices,
    max_before,
    min_after,
    with_row_number,
    sum_after,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: 50% in one group, 20% in the null group, and some null sort keys."""
    bucket = pmod(F.hash("id"), lit(10))
    return spark.range(5000).select(
        when(bucket < 5, "hot")
        .when(bucket < 8, (col("id") % 90).cast("string"))
        .alias("group"),
        nullif(col("id") % 7, lit(0)).alias("day"),
        xxhash64("id").alias("position"),
        nullif(col("id") % 5, lit(1)).alias("value"),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(
    skewed, partitions
):
    order_by = ["group", "day", "position"]
    numbered_df = with_row_number(
        skewed.repartition(partitions, "value"), order_by, "key", start=11
    )
    assert [row[-1] for row in collect_sorted_rows(numbered_df)] == list(
        range(11, 5011)
    )


def test_row_numbering_shuffles_once_and_avoids_single_partition(skewed):
    plan = get_physical_plan(with_row_number(skewed, ["position"], "key"))
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_row_numbering_handles_empty_input(skewed):
    assert with_row_number(skewed.limit(0), ["position"], "key").count() == 0


@pytest.mark.parametrize("ranges", [0, ordering.MAX_RANGES])
def test_row_numbering_handles_large_slice_count(skewed, monkeypatch, ranges):
    monkeypatch.setattr(ordering, "MAX_RANGES", ranges)
    monkeypatch.setattr(ordering, "Slices", partial(Slices, count=1_000_000))
    numbered_df = with_row_number(skewed.select("position"), ["position"], "key")
    assert [key for _, key in collect_sorted_rows(numbered_df)] == list(range(1, 5001))


def test_row_numbering_does_not_shuffle_joined_columns(spark):
    lookup_df = spark.sql("VALUES (1L, 'b'), (1L, 'a'), (2L, 'c') AS t(id, match)")
    join = partial(lookup, table=lookup_df, keys=["id"])
    numbered_df = with_row_number(
        spark.range(3), ["id"], "key", expand=join, then_by=["match"]
    )
    plan = get_physical_plan(numbered_df)
    assert plan.count("- Exchange") == 1 and plan.index("Join") < plan.index(
        "- Exchange"
    )
    assert collect_sorted_rows(numbered_df) == [
        (0, None, 1),
        (1, "a", 2),
        (1, "b", 3),
        (2, "c", 4),
    ]


def test_slices_split_skewed_group_evenly(skewed):
    sliced_df = Slices(skewed, ["group", "position"], count=10).assign(skewed, "slice")
    slice_sizes = dict(collect_sorted_rows(sliced_df.groupBy("slice").count()))
    assert sorted(slice_sizes) == list(range(10))
    assert max(slice_sizes.values()) < 1000


def test_running_aggregates_match_window_functions(skewed):
    order_by = ["day", "position"]
    value = col("value")
    window = Window.partitionBy("group").orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding)).alias("earlier"),
        zeroifnull(F.sum(value).over(following)).alias("later"),
        lag(value).over(window).alias("previous"),
        F.min("day").over(following).alias("next_day"),
    )
    aggregates = {
        "earlier": sum_before(value),
        "later": sum_after(value),
        "previous": max_before(struct(*order_by, value)),
        "next_day": min_after(col("day")),
    }
    actual_df = with_running_aggregates(skewed, ["group"], order_by, aggregates)
    assert collect_sorted_rows(
        actual_df.withColumn("previous", col("previous.value"))
    ) == collect_sorted_rows(expected_df)
    assert "SinglePartition" not in get_physical_plan(actual_df)


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["group"], [col("position")], 3, "place")
    assert top_df.filter("group = 'hot'").count() == 3
    assert "3, Partial" in get_physical_plan(top_df)
