"""Bin packing of documents into training sequences of several allowed lengths.

This is best-fit decreasing for bins of varying size and cost, following Crainic et al., "Efficient
lower bounds and heuristics for the variable cost and size bin packing problem" (2011). A document
is split only if it exceeds the maximum sequence length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from scorelake.operators.joins import lookup
from scorelake.storage.scratch import materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 5_000

PACKED_SCHEMA = (
    "doc_id bigint, piece int, first_token bigint, n_tokens int, "
    "sequence_id bigint, capacity int, position int"
)


def sequence_costs(
    capacities: Iterable[int] = CAPACITIES,
    overhead: float = 128,
    attention_parity: float = 24_576,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in token equivalents.

    Each sequence has a fixed ``overhead``. Attention cost is quadratic in the length and equals the
    cost of the rest of the model at ``attention_parity`` tokens.
    """
    return {
        size: overhead + size * (1 + size / attention_parity) for size in capacities
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign documents to sequences by ``n_tokens`` and return one row per document piece.

    ``costs`` maps each allowed length to its cost and defaults to `sequence_costs`. A piece is the
    ``n_tokens`` tokens of ``doc_id`` starting at ``first_token``. It is placed at ``position`` in
    sequence ``sequence_id``, which holds ``capacity`` tokens. Other input columns are dropped.

    Every row is packed, even if its id is null or duplicated. A document with a null or
    non-positive length yields one empty piece with no sequence. Ties in length are broken by id.
    Empty input produces empty output.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, which are packed
    independently. Each shard follows the corpus's length distribution, so only its last few
    sequences are underfilled. The result does not depend on how the input is partitioned.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and each must be positive"
        )
    pieces_df = materialize(_split_documents(docs, max(costs)))
    num_shards = max(1, math.ceil(pieces_df.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys).select(
            ["doc_id", "piece", "first_token", "n_tokens"]
        )
        bin_ids, positions, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        return (
            shard.append_column(
                "sequence_id", [(key[0].as_py() << 32) + np.array(bin_ids, np.int64)]
            )
            .append_column("capacity", [np.array(capacities, np.int32)[bin_ids]])
            .append_column("position", [np.array(positions, np.int32)])
        )

    has_tokens = col("n_tokens") > 0
    sharded_df = pieces_df.withColumn(
        "shard", pmod(xxhash64(*pieces_df.columns), num_shards)
    )
    packed_df = (
        sharded_df.filter(has_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, PACKED_SCHEMA)
    )
    return packed_df.unionByName(
        pieces_df.filter(~has_tokens).drop("copy"), allowMissingColumns=True
    )


def assemble_sequences(
    packed_df: DataFrame, docs: DataFrame, padding: int = 0
) -> DataFrame:
    """Build the token sequences planned by `pack_documents`.

    ``docs`` must have one row of ``token_ids`` per ``doc_id``. Each output row has the sequence's
    ``token_ids``, padded to its capacity, and the ``doc_ids`` and ``lengths`` of its pieces in
    order, which can be used to mask attention across documents.
    """
    piece_tokens = F.slice(
        "token_ids", (col("first_token") + 1).cast("int"), "n_tokens"
    ).alias("own")
    pieces = sort_array(
        collect_list(struct("position", "doc_id", "n_tokens", piece_tokens))
    )
    tokens = flatten("pieces.own")
    padded = concat(
        tokens, array_repeat(lit(padding), col("capacity") - F.size(tokens))
    )
    return (
        lookup(
            packed_df.filter("n_tokens > 0"),
            docs.select("doc_id", "token_ids"),
            ["doc_id"],
        )
        .groupBy("sequence_id", "capacity")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("lengths"),
        )
    )


def _split_documents(docs: DataFrame, max_length: int) -> DataFrame:
    """Split documents every ``max_length`` tokens, numbering duplicate rows to avoid shard skew."""
    length = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("length")
    counts_df = docs.groupBy(
        col("doc_id").cast("bigint").alias("doc_id"), length
    ).count()
    batch_size = 1 << 16
    batch_starts = sequence(lit(0), col("count") - 1, lit(batch_size))
    copy_ids = sequence("batch", least(col("batch") + batch_size, "count") - 1)
    piece_starts = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(max_length)
    )
    piece_length = least(col("length") - col("first_token"), lit(max_length)).cast(
        "int"
    )
    return (
        counts_df.withColumn("batch", explode(batch_starts))
        .withColumn("copy", explode(copy_ids))
        .select("*", posexplode(piece_starts).alias("piece", "first_token"))
        .select(
            "doc_id", "piece", "first_token", piece_length.alias("n_tokens"), "copy"
        )
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order. Return each item's bin and position, and each bin's capacity.

    Each item goes into the open bin where it leaves the least free space. If none fits, a new bin
    is opened with the lowest cost per usable token, given how many tokens remain to be packed.
    Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    bin_ids, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            candidates = (
                (costs[size] / min(size, remaining_tokens), size)
                for size in costs
                if size >= length
            )
            free_space = min(candidates)[1]
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))

    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    return (
        bin_ids,
        positions,
        [next(size for size in sizes_by_cost if size >= load) for load in loads],
    )
