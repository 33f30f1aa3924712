"""Candidate pair generation that avoids enumerating all pairs in an LSH bucket.

Each member is first compared with its bucket's leader, which resolves most buckets regardless of
size. For texts in the remaining buckets, an exact filter finds the pairs that could still match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    when,
)

from scorelake.llm.frames import bit
from scorelake.llm.near_duplicates.shingles import EPSILON, Similarity
from scorelake.operators.joins import lookup
from scorelake.storage.scratch import materialize

_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]


def bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for each member of a bucket with multiple nodes.

    The leader is the member whose buckets have the largest total size. Among edited copies, it is
    the one closest to the original and therefore the most likely to match the others.
    """
    entries = sketches.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = materialize(
        lookup(entries, shared_buckets, ["bucket"], "inner").select("*", centrality)
    )
    leader = F.max(struct("centrality", "node")).node.alias("leader")
    leaders = members.groupBy("bucket").agg(leader)
    return lookup(members.select("bucket", "node"), leaders, ["bucket"], "inner")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each non-leader ``node`` in a bucket with that bucket's leader, as ``other``."""
    non_leaders = members.filter(col("node") != col("leader"))
    return non_leaders.select("node", col("leader").alias("other")).distinct()


def find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for the nodes that share a bucket with another component.

    Leaders are excluded because they have already been compared with every member.
    """
    non_leaders = with_roots(members.filter(col("node") != col("leader")), roots)
    bucket_flags = non_leaders.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    unresolved = lookup(non_leaders, bucket_flags.filter("mixed"), ["bucket"], "semi")
    return unresolved.select("node", "root").distinct()


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``, defaulting to the node itself."""
    return lookup(nodes, roots, ["node"]).withColumn("root", coalesce("root", "node"))


def remaining_pairs(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all (``node``, ``other``) pairs with different roots that may reach the threshold.

    Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). With shingles ordered from rare to common, the overlap of two texts
    is at most the number of shingles remaining in either, counting from their first shared one.
    This gives an upper bound on the size of a matching text at each shingle, stored as ``room``.
    Texts that only share boilerplate exceed the bound at those shingles, so they are never paired.

    Copies edited in different places pass that check, so a bitmap filter prunes them in the join:
    each bit that differs between their parity bitmaps implies a shingle found in only one of them.
    """
    threshold = similarity.threshold - EPSILON
    prefixes = materialize(_prefixes(texts, similarity, threshold))

    # For each shingle, skip probing from the component of the text with the most slack. Every
    # candidate pair has at least one text outside that component.
    slack = col("room") - col("size")
    bounds = prefixes.groupBy("unit").agg(
        F.max(struct(slack.alias("slack"), "root")).alias("roomiest"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
    )
    probes = lookup(prefixes, bounds, ["unit"], "inner").filter(
        (col("root") != col("roomiest.root"))
        & (slack + col("roomiest.slack") >= 0)
        & (col("room") >= col("least_size"))
        & (col("size") <= col("most_room"))
    )
    # Materialize so that the two joins do not share a shuffle, which would prevent Spark from
    # splitting the skewed partition of a hot shingle in either join.
    probes = materialize(probes.select(prefixes.columns))

    partner = col("partner")
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(partner[name])) for name in _PARITY_COLUMNS
    )
    max_distance = (col("size") + partner["size"]) * (1 - threshold) / (1 + threshold)
    partners = prefixes.select("unit", struct("*").alias("partner"))
    pairs = lookup(probes, partners, ["unit"], "inner").filter(
        (col("root") != partner.root)
        & (col("room") >= partner["size"])
        & (col("size") <= partner.room)
        & (col("private") + partner.private + hamming_distance <= max_distance)
    )
    nodes = ["node", partner.node]
    return pairs.select(
        least(*nodes).alias("node"), greatest(*nodes).alias("other")
    ).distinct()


def _prefixes(texts: DataFrame, similarity: Similarity, threshold: float) -> DataFrame:
    """Return each text's prefix: the shingles that could be the first it shares with a match.

    Only shingles that occur in multiple components can contribute to a candidate pair's overlap.
    These are hashed into the parity bitmap, and the rest are counted in ``private``.
    """
    shingles = texts.select(
        "node", "root", similarity.units(col("text")).alias("units")
    ).select(
        "node",
        "root",
        size("units").alias("size"),
        explode_outer("units").alias("unit"),
    )
    is_shared = (F.min("root") < F.max("root")).alias("contested")
    frequencies = (
        shingles.groupBy("unit")
        .agg(count("*").alias("holders"), is_shared)
        .filter("contested")
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "unit")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(shiftright("unit", 6), len(_PARITY_COLUMNS))
    window_columns = {
        "left": row_number().over(frequency_window),
        "private": col("size") - count("*").over(full_window),
        **{
            name: bit_xor(when(word_index == i, bit(col("unit"))).otherwise(0)).over(
                full_window
            )
            for i, name in enumerate(_PARITY_COLUMNS)
        },
    }
    max_size = col("left") * (1 + threshold) / threshold - col("size")
    return (
        lookup(shingles, frequencies, ["unit"], "inner")
        .withColumns(window_columns)
        .filter(col("left") >= threshold * col("size"))
        .select(
            "unit",
            "node",
            "root",
            "size",
            max_size.alias("room"),
            "private",
            *_PARITY_COLUMNS,
        )
    )
