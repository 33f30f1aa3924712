"""Sparse logistic regression on term features, trained on probabilistic labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from scorelake.llm.arrays import KeySet, to_list_array
from scorelake.llm.batches import to_struct_array, make_text_udf
from scorelake.llm.toxicity.terms import (
    TERMS_PER_WORD,
    damped_term_frequency,
    extract_terms,
)
from scorelake.llm.words import Words

STEPS = 400
L1_PENALTY = 0.1
L2_PENALTY = 0.01

# Prior pseudocounts of toxic and total texts. With no training examples, the score is their ratio.
_PRIOR_TOXIC, _PRIOR_TEXTS = 0.1, 1.0
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with non-negative weights, so benign terms cannot cancel out toxic ones."""

    vocabulary: KeySet
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, columns, values = _extract_features(self.vocabulary, texts)
        weighted_sums = np.bincount(rows, self.weights[columns] * values, len(texts))
        return pa.array(_sigmoid(self.bias + weighted_sums))


def _extract_features(
    vocabulary: KeySet, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a length-normalised document-term matrix in COO format (rows, columns, values)."""
    words = Words(texts)
    n_features = max(len(vocabulary), 1)
    positions, term_ids = vocabulary.find(extract_terms(words))
    flat_indices = words.text_of(positions // TERMS_PER_WORD) * n_features + term_ids
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, n_features)
    return (
        rows,
        columns,
        damped_term_frequency(counts)
        / np.sqrt(1 + words.counts[rows] / _SHORT_TEXT_WORDS),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_classifier(examples_df: DataFrame, vocabulary: KeySet) -> Classifier:
    """Fit the classifier on a bounded sample with ``text`` and ``toxic`` (probability) columns.

    Features are extracted on the executors, and only the few non-zero values are collected.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(vocabulary, texts)
        return to_list_array(
            to_struct_array(term=columns, value=values), rows, len(texts)
        )

    features_udf = make_text_udf(
        featurize, "array<struct<term: bigint, value: double>>"
    )
    table = examples_df.select(
        xxhash64("text").alias("order"), "toxic", features_udf("text").alias("x")
    )
    table = table.toArrow().sort_by("order")
    matrix = table["x"].combine_chunks()
    rows = pc.list_parent_indices(matrix).to_numpy()
    columns, values = (field.to_numpy() for field in matrix.flatten().flatten())
    targets = table["toxic"].to_numpy()

    # Projected Adam; the last parameter is the bias.
    parameters = np.zeros(len(vocabulary) + 1)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        logits = bias + np.bincount(rows, weights[columns] * values, len(targets))
        errors = _sigmoid(logits) - targets
        weight_gradient = np.bincount(columns, errors[rows] * values, len(weights))
        gradient = np.append(
            weight_gradient + L1_PENALTY + L2_PENALTY * weights,
            errors.sum() + _PRIOR_TEXTS * _sigmoid(bias) - _PRIOR_TOXIC,
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            0.4 * (1 - step / STEPS) * first_moment / (np.sqrt(second_moment) + 1e-3)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return Classifier(vocabulary, parameters[:-1], float(parameters[-1]))
