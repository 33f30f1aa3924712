"""Tests for lookup and enrichment joins."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from scorelake.operators.joins import left_join_with_suffixes, lookup
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_null_safe_matching_is_opt_in(spark):
    df = spark.sql("VALUES ('a', 1), (NULL, 2), ('', 3) AS t(k, v)")
    lookup_df = spark.sql("VALUES ('a', 'found'), (NULL, 'null') AS t(k, w)")
    default_df = lookup(df, lookup_df, ["k"])
    assert collect_sorted_rows(default_df) == [
        (None, 2, None),
        ("", 3, None),
        ("a", 1, "found"),
    ]
    null_safe_df = lookup(df, lookup_df, ["k"], "inner", match_nulls=True)
    assert collect_sorted_rows(null_safe_df) == [(None, 2, "null"), ("a", 1, "found")]


def test_lookup_preserves_columns_named_like_temporary_join_keys(spark):
    df = spark.sql("VALUES ('a', 1), ('b', 2) AS t(k, _lookup_key_0)")
    lookup_df = spark.sql("VALUES ('a', 'found') AS t(k, _LOOKUP_KEY_1)")
    joined_df = lookup(df, lookup_df, ["k"])
    assert joined_df.columns == ["k", "_lookup_key_0", "_LOOKUP_KEY_1"]
    assert collect_sorted_rows(joined_df) == [("a", 1, "found"), ("b", 2, None)]


def test_left_join_keeps_all_matches_and_suffixes_colliding_columns(spark):
    left_df = spark.sql("VALUES ('a', 1, 0), ('b', 2, 0) AS t(k, `no.`, `no._x`)")
    right_df = spark.sql("VALUES ('a', 7), ('a', 8) AS t(k, `no.`)")
    joined_df = left_join_with_suffixes(left_df, right_df, "k")
    assert joined_df.columns == ["k", "no._x_x", "no._x", "no._y"]
    assert collect_sorted_rows(joined_df) == [
        ("a", 1, 0, 7),
        ("a", 1, 0, 8),
        ("b", 2, 0, None),
    ]


def test_uses_skew_join_when_aggregated_table_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 60_000, 1, 6).select(
        skewed_key.alias("k"), sha1(F.hex("id")).alias("text")
    )
    joined_df = lookup(df, df.groupBy("k").count(), ["k"])
    aggregated_df = joined_df.groupBy("k").agg(F.max("text"), F.max("count"))
    assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(aggregated_df)
