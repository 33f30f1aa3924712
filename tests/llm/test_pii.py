"""Test the PII patterns, the tagger and its training. All PII in this file is synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm.pii import network, scan
from scorelake.llm.pii.examples import augment_snippets, build_labelled_examples
from scorelake.llm.pii.network import NUM_TAGS, Weights
from scorelake.llm.pii.patterns import KINDS, pattern_spans
from scorelake.llm.pii.training import loss_and_gradients, train
from tests.llm.corpus import (
    collect_added_columns,
    as_tuples,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
RESULT_COLUMNS = ("pattern_spans", "spans", "masked_text")


def naive_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        return {
            "email": lambda: True,
            "ip": lambda: all(int(octet) <= 255 for octet in value.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": lambda: 10 <= len(digits) <= 15,
        }[kind]()

    matches = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    return [(kind, start, end) for start, _, kind, end in matches]


@pytest.fixture(scope="module")
def weights() -> Weights:
    return train(
        augment_snippets([generate_text(seed, 14) for seed in range(500)], 6000)
    )


def test_pattern_spans_match_reference_patterns():
    rng = random.Random(0)
    parts = ["0", "00", "1", "256", "0255", "0000000", *"..- +@", "a.b", "_", "("]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(5000)]
    expected = [naive_spans(text) for text in texts]
    assert [pattern_spans(text) for text in texts] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(KINDS)


def test_long_near_matches_scan_in_linear_time():
    assert pattern_spans(f"{'a' * 10**6} @ {'1' * 10**6} 1.1.1.{'9' * 10**4}") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.5, param.shape) for param in Weights.random(rng, 3, 2))
    )
    symbols = rng.integers(4, size=(7, 3))
    tags = rng.integers(NUM_TAGS, size=(7, 3))
    _, gradients = loss_and_gradients(weights, symbols, tags)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        perturbed = (
            weights._replace(**{name: getattr(weights, name) + s})
            for s in (step, -step)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(w, symbols, tags)[0] for w in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        ), name


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, NUM_TAGS, 30))
    transitions = rng.normal(size=(NUM_TAGS, NUM_TAGS))
    scores[:, network.OUTSIDE_TAG, :10] += 9
    for emissions, tags in zip(
        scores.transpose(2, 0, 1), network.viterbi(scores, transitions).T
    ):
        path_scores = {
            path: emissions[range(4), path].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in itertools.product(range(NUM_TAGS), repeat=4)
        }
        assert tuple(tags) == max(path_scores, key=path_scores.get)


def test_tagger_precision_and_recall_on_held_out_data(weights):
    held_out = augment_snippets(
        [generate_text(-seed, 80) for seed in range(1, 300)], 600, seed=1
    )
    predictions = scan.predict_spans(weights, pa.array([text for text, _ in held_out]))
    true_positives = sum(
        len(set(predicted) & set(spans))
        for predicted, (_, spans) in zip(predictions, held_out)
    )
    assert true_positives > 0.95 * len(held_out)
    assert true_positives > 0.95 * sum(map(len, predictions))


def test_tagger_detects_card_format_regardless_of_digits(weights):
    texts = [f"pay with {'.'.join([digit * 4] * 4)} now" for digit in "0123456789"]
    assert scan.predict_spans(weights, pa.array(texts)) == [[("card", 9, 28)]] * 10


def test_spans_are_not_split_at_window_boundaries(weights):
    starts = range(
        scan.WINDOW_CORE_SIZE - scan.WINDOW_MARGIN - 20,
        scan.WINDOW_CORE_SIZE + scan.WINDOW_MARGIN + 5,
    )
    texts = [
        f"{generate_text(0, 99)[: start - 1]} (202) 555-0143 {generate_text(1, 99)}"
        for start in starts
    ]
    expected = [[("phone", start, start + 14)] for start in starts]
    assert scan.predict_spans(weights, pa.array(texts)) == expected


def test_tagger_preserves_regex_spans_and_detects_other_formats(spark, weights):
    texts = [
        "é😀 write to jo.1@mail.example.org or call (202) 555-0143 today",
        "from 192.0.2.1 pay 4111 1111 1111 1111 or 4111.1111.1111.1111 now",
        "not 4111111111111112 nor 192.0.2.256 on 2024-05-17 at 12:30",
        "+1 (202) 555-0143 and 192.0.2.1@example.org",
    ]
    rows = with_edge_case_rows(texts, long_words=60_000)
    docs = create_documents_df(spark, rows, *RESULT_COLUMNS)
    results = collect_added_columns(docs, scan.find_pii(docs, weights), *RESULT_COLUMNS)
    for (_, text), (regex_spans, spans, masked) in zip(rows, results, strict=True):
        assert as_tuples(regex_spans) == naive_spans(text)
        assert set(as_tuples(regex_spans)) <= set(as_tuples(spans))
        assert naive_spans(masked) == [] and (spans or masked == text)
    assert [masked for _, _, masked in results[:4]] == [
        "é😀 write to [EMAIL] or call [PHONE] today",
        "from [IP] pay [CARD] or [CARD] now",
        texts[2],
        "[PHONE] and [EMAIL]",
    ]
    assert results[9][2] == rows[9][1].replace(texts[0], results[0][2])


def test_empty_input_returns_no_rows_but_generates_training_examples(spark, weights):
    assert scan.find_pii(create_documents_df(spark, []), weights).count() == 0
    assert [
        len(spans)
        for _, spans in build_labelled_examples(create_documents_df(spark, []), 5)
    ] == [1] * 5
