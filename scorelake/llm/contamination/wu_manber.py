"""Multi-pattern search over byte strings.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). To vectorize the scan
with NumPy, the text is split into lanes whose cursors advance in lockstep.
"""

from collections.abc import Iterator

import numpy as np

from scorelake.llm.arrays import (
    ByteReader,
    repeat_indices,
    splitmix64,
    slice_by_weight,
    hash_slot,
)

# The shortest pattern limits the maximum shift, so short patterns get separate tables.
_WIDTHS = np.array([1, 3, 6, 12, 24, 48])
_LANE_WIDTHS = 8
_COMPARISON_BATCH_SIZE = 1 << 18


class PatternSet:
    """A searchable set of non-empty byte patterns, built from a data buffer and its offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._patterns = ByteReader(data)
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        widths = _WIDTHS[np.searchsorted(_WIDTHS, self.lengths, side="right") - 1]
        self._tables = [
            _SearchTables(
                self._patterns, offsets, np.flatnonzero(widths == width), int(width)
            )
            for width in np.unique(widths)
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        text = ByteReader(data)
        matches = [np.zeros((2, 0), np.int64)]
        for tables in self._tables:
            for ends, pattern_ids in tables.candidates(text, len(data)):
                matches.extend(
                    self._confirmed(text, ends - self.lengths[pattern_ids], pattern_ids)
                )
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _confirmed(
        self, text: ByteReader, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidates against the text, eight bytes at a time, and yield exact matches."""
        pending = np.stack([starts, pattern_ids])[:, starts >= 0]
        offset = 0
        while pending.size:
            starts, pattern_ids = pending
            remaining = self.lengths[pattern_ids] - offset
            expected = self._patterns.read(
                self._starts[pattern_ids] + offset, remaining
            )
            is_equal = text.read(starts + offset, remaining) == expected
            yield pending[:, is_equal & (remaining <= 8)]
            pending = pending[:, is_equal & (remaining > 8)]
            offset = offset + 8


class _SearchTables:
    """Shift table and hash buckets for the ``width``-byte suffixes of a group of patterns."""

    def __init__(
        self,
        patterns: ByteReader,
        offsets: np.ndarray,
        pattern_ids: np.ndarray,
        width: int,
    ):
        self._width = width
        self._block = min(width // 2 + 1, 8)
        ends = offsets[pattern_ids + 1]

        # A block's shift is its minimum distance from the end of any pattern.
        max_shift = width - self._block + 1
        self._bits = min((len(pattern_ids) * max_shift).bit_length() + 3, 25)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(patterns, ends - shift)] = shift

        suffixes = self._suffix_hashes(patterns, ends)
        order = np.argsort(suffixes)
        self._suffixes = suffixes[order]
        self._members = pattern_ids[order]

    def candidates(
        self, text: ByteReader, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and pattern indices of candidate matches in bounded batches."""
        ends = self._stops(text, size)
        suffixes = self._suffix_hashes(text, ends)
        bucket_starts = np.searchsorted(self._suffixes, suffixes)
        bucket_sizes = (
            np.searchsorted(self._suffixes, suffixes, side="right") - bucket_starts
        )
        for batch in slice_by_weight(bucket_sizes, _COMPARISON_BATCH_SIZE):
            indices, offsets = repeat_indices(bucket_sizes[batch])
            yield ends[batch][indices], self._members[
                bucket_starts[batch][indices] + offsets
            ]

    def _stops(self, text: ByteReader, size: int) -> np.ndarray:
        """Scan the text using the shift table and return the positions with a zero shift."""
        lane_size = _LANE_WIDTHS * self._width
        cursors = np.arange(self._width, size + 1, lane_size)
        limits = np.minimum(cursors + lane_size, size + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, reader: ByteReader, ends: np.ndarray) -> np.ndarray:
        return hash_slot(reader.read(ends - self._block, self._block), self._bits)

    def _suffix_hashes(self, reader: ByteReader, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for remaining in range(self._width, 0, -8):
            hashes = splitmix64(hashes ^ reader.read(ends - remaining, remaining))
        return hashes
