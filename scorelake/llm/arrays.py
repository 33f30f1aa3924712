"""Vectorized NumPy utilities for executor-side text processing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, counter: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values by seeding SplitMix64 with each and taking output number ``counter``."""
    mixed = values + np.asarray(counter + 1, np.uint64).reshape(-1) * GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count, and number the repeats: [2, 1] gives [0, 0, 1], [0, 1, 0]."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (counts.cumsum() - counts)[indices]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into one or more contiguous slices.

    The total weight of each slice, excluding its last item, is less than ``limit``.
    """
    slice_ids = (weights.cumsum() - weights) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(weights)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array. It must have no nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(
    values: np.ndarray | pa.Array, list_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group values into ``count`` lists by ``list_ids``, which must be in ascending order."""
    offsets = np.searchsorted(list_ids, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class ByteReader:
    """Vectorized reader that loads up to eight bytes as a uint64 from each buffer position."""

    _MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._numbers = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes, capped at eight, from each position."""
        return self._numbers[positions] & self._MASKS[np.minimum(lengths, 8)]


class KeySet:
    """A set of 64-bit keys, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self._bits = min(len(self.keys).bit_length() + 6, 24)
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[hash_slot(self.keys, self._bits)] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the probes that are in the set, and their indices in ``keys``."""
        candidates = np.flatnonzero(self._occupied[hash_slot(probes, self._bits)])
        key_indices = np.searchsorted(self.keys, probes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == probes[candidates]
        return candidates[is_match], key_indices[is_match]


def hash_slot(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit keys to indices in a hash table with ``2 ** bits`` slots."""
    return ((keys * GOLDEN_GAMMA) >> np.uint64(64 - bits)).view(np.int64)
