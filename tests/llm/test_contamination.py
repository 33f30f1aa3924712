"""Test contamination detection and Wu-Manber search against brute-force references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.arrays import to_utf8_buffers
from scorelake.llm.contamination.scan import BLOCK_BYTES, find_contamination
from scorelake.llm.contamination.wu_manber import PatternSet
from tests.llm.corpus import (
    collect_added_columns,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "contaminated")
PASSAGE = generate_text("passage", 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:20])),
    (9, "q"),
    (2, "Two, Words"),
]
BENCHMARK_ITEMS += [
    (None, "no id here"),
    (3, None),
    (4, "..."),
    (5, "École"),
    (6, "z " * 40),
    BENCHMARK_ITEMS[0],
]
TEXTS = [
    ",\n".join(PASSAGE[3:20]).replace("a", "A"),
    f"{generate_text(1, 247)} {' '.join(PASSAGE[:13])}",
    f"{generate_text(1, 248)} {' '.join(PASSAGE[:13])}",
    " ".join(PASSAGE[:12]),
    " ".join(PASSAGE[12:24]),
    f"x{' '.join(PASSAGE[:13])} two wordsmiths qq école",
    "q TWO_words q, no id here: École",
    "z " * 500,
]


def naive_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        n = min(len(item_words), 13)
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) - n + 1 if item_words else 0):
            if tuple(words[i : i + n]) in ngrams:
                hits.update(range(i, i + n))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        sorted(hits),
        sorted_ids,
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000])
def test_contamination_matches_brute_force(spark, block_bytes):
    rows = with_edge_case_rows(TEXTS, long_words=100_000)
    docs = create_documents_df(spark, rows, *RESULT_COLUMNS, "item_id", "_more")
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    actual = collect_added_columns(
        docs,
        find_contamination(docs, benchmark, block_bytes=block_bytes),
        *RESULT_COLUMNS,
    )
    assert actual == [naive_contamination(text, BENCHMARK_ITEMS) for _, text in rows]
    assert [row[-1] for row in actual[:6]] == [True, True, False, False, False, False]
    assert actual[0][2] == ["10", "9"]


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, "a b")])
    empty_benchmark = spark.sql("SELECT 1 item_id, 'a' text LIMIT 0")
    assert collect_added_columns(
        docs, find_contamination(docs, empty_benchmark), *RESULT_COLUMNS
    ) == [(2, [], [], False)]
    assert find_contamination(docs.limit(0), empty_benchmark).count() == 0


@settings(deadline=None)
@given(
    st.text("ab", max_size=60),
    st.integers(1, 30),
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 70), st.sampled_from("ab"))),
)
def test_pattern_search_finds_all_occurrences(base_text, repeats, pattern_specs):
    text = base_text * repeats
    patterns = [
        prefix + text[start : start + length] for start, length, prefix in pattern_specs
    ]
    actual = PatternSet(*to_utf8_buffers(pa.array(patterns, pa.string()))).find(
        np.frombuffer(text.encode(), np.uint8)
    )
    expected = [
        (start, index)
        for start in range(len(text))
        for index, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]
    assert sorted(zip(*actual)) == expected
