"""Test near-duplicate clustering against an all-pairs reference, and signature accuracy."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorelake.llm import frames
from scorelake.llm.arrays import splitmix64
from scorelake.llm.near_duplicates.candidates import remaining_pairs
from scorelake.llm.near_duplicates.classes import drop_duplicates, label_duplicates
from scorelake.llm.near_duplicates.darts import compute_signature
from scorelake.llm.near_duplicates.shingles import Similarity
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_added_columns,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)


def naive_similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    """Return all pairs of texts whose weighted Jaccard similarity is 0.8 or more."""
    inverted_index, sizes = defaultdict(list), []
    for index, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text.lower())
        count = max(len(words) - 4, bool(words))
        sizes.append(count)
        for shingle, weight in Counter(
            tuple(words[i : i + 5]) for i in range(count)
        ).items():
            inverted_index[shingle].append((index, weight))
    overlaps = Counter()
    for postings in inverted_index.values():
        for i, (index, weight) in enumerate(postings):
            for other_index, other_weight in postings[i + 1 :]:
                overlaps[index, other_index] += min(weight, other_weight)
    return {
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (sizes[a] + sizes[b] - n)
    }


def naive_clusters(rows: list[tuple]) -> list[tuple]:
    texts = sorted({text or "" for _, text in rows})
    clusters = {text: {text} for text in texts}
    for left, right in naive_similar_pairs(texts):
        merged = clusters[texts[left]] | clusters[texts[right]]
        clusters |= dict.fromkeys(merged, merged)
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[min(clusters[text or ""])].append(doc_id)
    member_ids_per_row = (ids_by_cluster[min(clusters[text or ""])] for _, text in rows)
    return [
        (min(set(ids) - {None}, default=None), len(ids)) for ids in member_ids_per_row
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = generate_text(
            rng.random(), rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicate_texts() -> list[str]:
    """Return edited copies, edit chains and shared passages, many near the similarity threshold."""
    rng = random.Random(0)
    texts = [
        generate_text("exact", 50),
        "Short, and SWEET",
        "short and sweet!",
        "short and sour",
    ]
    texts += [
        apply_random_edits(rng, generate_text("family", 120), rng.randint(1, 5))
        for _ in range(120)
    ]
    texts += [
        f"{generate_text('passage', 90)} {generate_text(i, rng.randint(5, 40))}"
        for i in range(80)
    ]
    texts += [generate_text("border", size) for size in (84, 104, 130)]
    texts += ["la " * 50, "la " * 56, "la " * 200]
    for _ in range(12):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts) > 210 else generate_text("chain", 100), 1
            )
        )
    return texts


def test_clusters_match_all_pairs_reference(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = with_edge_case_rows(generate_near_duplicate_texts())
    rows += [(1000 + i, rows[0][1]) for i in range(150)]
    rows += [
        (None, "only null ids"),
        (None, "only null ids"),
        (999, generate_text("long", 39_000)),
    ]
    docs = create_documents_df(spark, rows, "class_id", "root", "_class", "buckets")
    assert collect_added_columns(
        docs, label_duplicates(docs), "class_id", "class_size"
    ) == naive_clusters(rows)


def test_drop_duplicates_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, None),
    ]
    rows += [(9, ""), (5, "alone"), (None, "nameless")]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        rows[i] for i in (8, 1, 7, 3, 5)
    ]


def test_drop_duplicates_handles_saturated_bloom_filter(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    rows = [(doc_id, generate_text(doc_id % 150, 40)) for doc_id in range(250)]
    rows += [
        rows[0],
        (None, "only null ids"),
        (None, "only null ids"),
        (None, "nameless"),
    ]
    deduplicated = drop_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert Counter(collect_sorted_rows(deduplicated)) == Counter(
        [*rows[:150], *rows[-2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert label_duplicates(create_documents_df(spark, [])).count() == 0


def test_exact_filter_keeps_similar_pairs_and_prunes_boilerplate_pairs(spark):
    near_duplicates = generate_near_duplicate_texts()
    texts = [
        *near_duplicates,
        *(
            f"{generate_text('boilerplate', 80)} {generate_text(-i, 15)}"
            for i in range(1, 400)
        ),
    ]
    nodes = create_documents_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id node", "doc_id root", "text"
    )
    candidates = set(collect_sorted_rows(remaining_pairs(nodes, Similarity())))
    assert naive_similar_pairs(near_duplicates) <= candidates
    assert max(right for _, right in candidates) < len(near_duplicates)


def test_prunes_most_pairs_just_below_similarity_threshold(spark):
    rng, texts = random.Random(0), []
    for copy_id in range(300):
        words = generate_text("lost original", 130).split()
        for pos in (rng.randrange(5, 60), rng.randrange(65, 125)):
            words[pos] = f"edit{copy_id}"
        texts.append(" ".join(words))
    nodes = create_documents_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id node", "doc_id root", "text"
    )
    candidates = set(collect_sorted_rows(remaining_pairs(nodes, Similarity())))
    similar_pairs = naive_similar_pairs(texts)
    assert similar_pairs and similar_pairs <= candidates
    assert len(candidates) < 0.05 * 300 * 299 / 2


@pytest.mark.parametrize("scale", [0.01, 1, 500])
def test_signatures_estimate_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(0)
    errors = []
    for seed in range(40):
        elements = splitmix64(np.arange(30, dtype=np.uint64), seed)
        weights_a, weights_b = scale * rng.exponential(size=(2, 30))
        estimate = np.mean(
            compute_signature(elements, weights_a, 200)
            == compute_signature(elements, weights_b, 200)
        )
        errors.append(
            estimate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.05
