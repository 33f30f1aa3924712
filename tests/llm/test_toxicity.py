"""Test the label model on simulated votes and the full toxicity model on synthetic texts."""

import random

import numpy as np
import pytest

from scorelake.llm.toxicity import model as toxicity
from scorelake.llm.toxicity.label_model import fit_label_model
from tests.llm.corpus import (
    collect_added_columns,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

KNOWN_INSULTS = ["idiot", "Moron", "scum", "pathetic", "LOSER"]
UNKNOWN_INSULTS = ["grumblak", "grumblez", "grumblö", "snorvel"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 200)).split()
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def generate_corpus(seeds: range, *lexicons: list[str]) -> list[str]:
    """Return one text per seed. Multiples of eight are toxic and cycle through the lexicons."""
    return [
        (
            generate_text(seed, 20 + seed % 200)
            if seed % 8
            else generate_toxic_text(seed, lexicons[seed // 8 % len(lexicons)])
        )
        for seed in seeds
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    vote_probs = np.array([[0.02, 0.03, 0.2, 0.02, 0.5], [0.7, 0.5, 0.6, 0.6, 0.1]])
    votes = rng.random((len(is_toxic), 5)) < vote_probs[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 2]])
    polarities = [True, True, True, True, False, True]
    vote_patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), polarities
    )

    true_accuracies = [
        np.mean(is_toxic[mask] == polarity)
        for mask, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.correlations[2, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b100100, 0b000011])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.9


def test_supervised_training_learns_insults_missed_by_labeling_functions(spark):
    rows = with_edge_case_rows(
        generate_corpus(range(800), KNOWN_INSULTS, UNKNOWN_INSULTS)
    )
    rows += [(2000 + i, f"{rows[8][1]} {i}") for i in range(300)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    labels += [(doc_id, 1) for doc_id in range(2000, 2300)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    docs_df = create_documents_df(spark, rows, "score", "predicted", "toxic", "family")
    model = toxicity.train(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores, predictions = zip(
        *collect_added_columns(
            docs_df, toxicity.score(docs_df, model), "score", "predicted"
        )
    )
    assert list(predictions[400:800]) == [
        int(doc_id % 8 == 0) for doc_id in range(400, 800)
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert set(scores[800:805]) == {min(scores)}, "texts without words score lowest"
    assert scores[0] == scores[806] == scores[808] == scores[810], "ids play no part"


def test_classifier_learns_cooccurring_insults_without_labels(spark):
    docs_df = create_documents_df(
        spark,
        list(
            enumerate(generate_corpus(range(1600), KNOWN_INSULTS * 3 + UNKNOWN_INSULTS))
        ),
    )
    model = toxicity.train(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    texts = [
        generate_toxic_text(-1, KNOWN_INSULTS),
        generate_toxic_text(-1, UNKNOWN_INSULTS),
        generate_text(-1, 100),
    ]
    holdout_df = create_documents_df(spark, list(enumerate(texts)))
    known, unknown, clean = collect_added_columns(
        holdout_df, toxicity.score(holdout_df, model), "score", "predicted"
    )
    assert (known[1], clean[1]) == (1, 0)
    assert unknown[0] > 2 * clean[0]


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = toxicity.train(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.score(create_documents_df(spark, []), model).count() == 0
    assert toxicity.score(
        create_documents_df(spark, [(1, "a")]), model
    ).first().score == pytest.approx(0.1, 0.05)
