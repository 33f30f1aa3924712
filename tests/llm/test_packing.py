"""Test that packing places each token exactly once and uses the cheapest capacity that fits."""

import random
from collections import Counter, defaultdict

import pytest

from scorelake.llm.columns import sanitize_text
from scorelake.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    sequence_costs,
)
from scorelake.llm.tokenizer import Tokenizer
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text

COSTS = {4: 6.0, 10: 11.0, 20: 30.0}


def assert_packs_exactly(
    pieces: list[dict], lengths: list[tuple], costs: dict[int, float]
) -> None:
    """Assert that pieces cover each document exactly and fill sequences contiguously from 0."""
    max_capacity = max(costs)
    expected = Counter(
        (doc_id, piece, offset, min(max_capacity, length - offset))
        for doc_id, length in (
            (doc_id, max(length or 0, 0)) for doc_id, length in lengths
        )
        for piece, offset in enumerate(range(0, max(length, 1), max_capacity))
    )
    piece_columns = ("doc_id", "piece", "first_token", "n_tokens")
    assert (
        Counter(tuple(piece[name] for name in piece_columns) for piece in pieces)
        == expected
    )

    sequences = defaultdict(list)
    for piece in pieces:
        assert (piece["sequence_id"] is None) == (piece["n_tokens"] == 0)
        sequences[piece["sequence_id"]].append(piece)
    sequences.pop(None, None)
    for sequence_pieces in sequences.values():
        used_tokens = 0
        for piece in sorted(sequence_pieces, key=lambda piece: piece["position"]):
            assert piece["position"] == used_tokens
            used_tokens += piece["n_tokens"]
        cheapest_capacity = min(
            (size for size in costs if size >= used_tokens), key=costs.get
        )
        assert {piece["capacity"] for piece in sequence_pieces} == {cheapest_capacity}


def test_best_fit_selects_tightest_bin_and_shrinks_capacities():
    bins, positions, capacities = pack_best_fit([12, 9, 7, 6, 5, 4, 1, 1], COSTS)
    assert bins == [0, 1, 0, 2, 3, 2, 0, 1]
    assert positions == [0, 0, 12, 0, 0, 6, 19, 9]
    assert capacities == [20, 10, 10, 10]
    assert pack_best_fit([8, 3], COSTS)[2] == [10, 4]
    assert pack_best_fit([7, 7], {8: 8.0, 12: 9.0})[2] == [8, 8]


def test_packing_handles_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [(doc_id, int(rng.lognormvariate(6.5, 1.1))) for doc_id in range(3000)]
    lengths += [
        (-1, None),
        (-2, 0),
        (-3, -5),
        (None, 7),
        (None, 7),
        (-4, 8192),
        (-5, 10**6),
    ]
    lengths += [(7, 300)] * 1500
    docs = spark.createDataFrame(lengths, "doc_id bigint, n_tokens bigint")
    docs = docs.selectExpr("*", "'x' shard", "'x' count", "'x' length", "'x' piece")
    packed = pack_documents(docs, pieces_per_shard=1000).toArrow()
    assert_packs_exactly(packed.to_pylist(), lengths, sequence_costs())
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        pack_documents(docs.repartition(5), pieces_per_shard=1000)
    )

    sequences = packed.drop_null().group_by(["sequence_id", "capacity"]).aggregate([])
    assert sum(packed["n_tokens"].to_pylist()) > 0.99 * sum(
        sequences["capacity"].to_pylist()
    )
    assert len(sequences["capacity"].unique()) >= 3
    shard_sizes = Counter(
        sequence_id >> 32
        for sequence_id in packed["sequence_id"].drop_null().to_pylist()
    )
    assert (
        max(shard_sizes.values()) < 1100
    ), "the repeated row is spread over the shards"


def test_assembled_sequences_preserve_all_document_tokens(spark):
    tokenizer = Tokenizer.named("piece_bpe_32k.model")
    docs = create_documents_df(
        spark, [(size, generate_text(size, size)) for size in range(12)]
    ).withColumns(
        {
            "token_ids": tokenizer.encode(sanitize_text()),
            "n_tokens": tokenizer.count(sanitize_text()),
        }
    )
    actual = []
    for _, tokens, doc_ids, lengths in collect_sorted_rows(
        assemble_sequences(pack_documents(docs, COSTS), docs, padding=-1)
    ):
        assert len(tokens) in COSTS and set(tokens[sum(lengths) :]) <= {-1}
        for doc_id, length in zip(doc_ids, lengths, strict=True):
            actual.append((doc_id, tokens[:length]))
            tokens = tokens[length:]
    assert sorted(actual) == sorted(
        (doc_id, tokens[offset : offset + 20])
        for doc_id, tokens in collect_sorted_rows(docs.select("doc_id", "token_ids"))
        for offset in range(0, len(tokens), 20)
    )


def test_handles_empty_input_and_rejects_empty_sequence_costs(spark):
    docs = spark.sql("SELECT 1 doc_id, 1 n_tokens LIMIT 0")
    assert pack_documents(docs).count() == 0
    with pytest.raises(ValueError, match="sequence length"):
        pack_documents(docs, {})
