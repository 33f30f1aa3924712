"""Shingle similarity settings and text UDFs for near-duplicate detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from scorelake.llm.arrays import repeat_indices, splitmix64
from scorelake.llm.batches import make_text_udf
from scorelake.llm.near_duplicates.darts import compute_signature
from scorelake.llm.words import Words

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
EPSILON = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of word shingles, weighted by occurrence count.

    Case and punctuation are ignored. A text shorter than ``shingle_words`` is a single shingle. The
    number of LSH bands is chosen so that a pair at the threshold shares no band with a probability
    of at most ``miss_chance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    miss_chance: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        return math.ceil(
            math.log(self.miss_chance) / math.log(1 - self.threshold**self.band_size)
        )

    def buckets(self, text: Column) -> Column:
        """Return one LSH bucket hash per band, or an empty array if the text has no words."""
        return make_text_udf(self._buckets, "array<bigint>")(text)

    def units(self, text: Column) -> Column:
        """Return one hash per shingle occurrence, reducing a weighted set to an unweighted one."""
        return make_text_udf(
            lambda texts: _to_hash_lists(self._units(texts)), "array<bigint>"
        )(text)

    def between(self, left: Column, right: Column) -> Column:
        """Return the exact similarity of two texts, or 0 if either has no words."""
        return make_text_udf(self._similarities, "double")(left, right)

    def _weighted(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        shingles = Words(texts).shingles(self.shingle_words)
        return [
            np.unique(text_shingles, return_counts=True) for text_shingles in shingles
        ]

    def _buckets(self, texts: pa.Array) -> pa.Array:
        coordinates = np.arange(self.bands * self.band_size)

        def hash_bands(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
            if len(elements) == 0:
                return elements
            ranks = compute_signature(elements, weights, len(coordinates))
            return (
                splitmix64(ranks.view(np.uint64), coordinates)
                .reshape(-1, self.band_size)
                .sum(axis=1)
            )

        return _to_hash_lists(
            [hash_bands(*weighted_set) for weighted_set in self._weighted(texts)]
        )

    def _units(self, texts: pa.Array) -> list[np.ndarray]:
        def hash_occurrences(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
            element_idx, occurrence_idx = repeat_indices(weights)
            return splitmix64(elements[element_idx], occurrence_idx)

        encoded = texts.dictionary_encode()
        hashes = [
            hash_occurrences(*weighted_set)
            for weighted_set in self._weighted(encoded.dictionary)
        ]
        return [hashes[index] for index in encoded.indices.to_pylist()]

    def _similarities(self, left: pa.Array, right: pa.Array) -> pa.Array:
        def jaccard(left_hashes: np.ndarray, right_hashes: np.ndarray) -> float:
            num_shared = len(
                np.intersect1d(left_hashes, right_hashes, assume_unique=True)
            )
            return num_shared / max(
                len(left_hashes) + len(right_hashes) - num_shared, 1
            )

        return pa.array(
            map(jaccard, self._units(left), self._units(right)), pa.float64()
        )


def _to_hash_lists(hash_arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashes.view(np.int64) for hashes in hash_arrays], pa.list_(pa.int64())
    )
