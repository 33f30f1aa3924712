"""Connected components for graphs of any size, using only joins and aggregations.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and long chains converge in a logarithmic number of
iterations. No step collects a node's neighbours, so a high-degree node costs no more than any other
hot join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from scorelake.operators.joins import lookup
from scorelake.storage.scratch import step_store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``root`` of its component.

    The root is the smallest node in the component. Roots do not get a row of their own.
    """
    endpoint_cols = edges_df.columns
    checkpoint = step_store(edges_df.sparkSession)
    graph_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    graph_df = checkpoint(graph_df.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(graph_df):
        graph_df = checkpoint(_small_star(_large_star(graph_df)))
    return graph_df


def _get_min_neighbours(edges_df: DataFrame, key_col: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(key_col)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df, "root"), ["root"])
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df, "node"), ["node"])
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    grouped_endpoints = edges_df.unpivot([], ["node", "root"], "end", "id").groupBy(
        "id"
    )
    has_extra_edges = bool_or(col("end") == "node") & (count("*") > 1)
    return (
        grouped_endpoints.agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
