"""Vectorized tokenization of a batch of texts, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.arrays import (
    GOLDEN_GAMMA,
    ByteReader,
    repeat_indices,
    splitmix64,
    to_utf8_buffers,
)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


class Words:
    """The lowercased words of a batch of texts, stored as ranges in a single byte array.

    The delimiters are non-alphanumeric ASCII characters, the Latin-1 symbols and the General
    Punctuation block up to U+203F. With ``ascii_only``, all non-ASCII characters are treated as
    word characters and keep their case.

    Text ``i`` spans the word indices from ``firsts[i]`` to ``firsts[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, *, ascii_only: bool = False):
        texts = texts.cast(pa.string())
        texts = texts if ascii_only else pc.utf8_lower(texts)
        self._raw, self._offsets = to_utf8_buffers(
            pc.binary_join_element_wise(texts, "", " ")
        )
        self._data = np.frombuffer(
            bytearray(self._raw).translate(_NORMALIZATION_TABLE), np.uint8
        )
        if not ascii_only:
            self._blank_punctuation()
        self._inside = self._data != _SPACE
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.firsts = np.searchsorted(self.starts, self._offsets)
        self.counts = np.diff(self.firsts)

    def _blank_punctuation(self) -> None:
        symbols = np.flatnonzero(self._raw == 0xC2)
        punctuation = np.flatnonzero(self._raw == 0xE2)
        punctuation = punctuation[self._raw[punctuation + 1] == 0x80]
        self._data[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = _SPACE

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    @cached_property
    def _reader(self) -> ByteReader:
        return ByteReader(self._data)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = splitmix64(self.stems(8))
        long_words = np.flatnonzero(self.lengths > 8)
        word_indices, block_indices = repeat_indices(
            (self.lengths[long_words] - 1) // 8
        )
        word_indices = long_words[word_indices]
        offsets = 8 * (block_indices + 1)
        tail_blocks = self._reader.read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, splitmix64(tail_blocks, offsets))
        return hashes

    def stems(self, num_bytes: int) -> np.ndarray:
        """Pack the first ``num_bytes`` bytes (at most eight) of each word into an integer."""
        return self._reader.read(self.starts, np.minimum(self.lengths, num_bytes))

    def runs(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, ngram_size):
            shifted_hashes = np.roll(self.hashes, -shift)
            text_indices, offsets_from_end = repeat_indices(
                np.minimum(self.counts, shift)
            )
            shifted_hashes[self.firsts[text_indices + 1] - 1 - offsets_from_end] = 0
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += shifted_hashes
        return ngram_hashes

    def shingles(self, ngram_size: int) -> list[np.ndarray]:
        """Return the shingle hashes of each text.

        A text with at least one but fewer than ``ngram_size`` words yields a single shingle.
        """
        ngram_hashes = self.runs(ngram_size)
        shingle_counts = np.maximum(self.counts - ngram_size + 1, self.counts > 0)
        return [
            ngram_hashes[start : start + count]
            for start, count in zip(self.firsts, shingle_counts)
        ]

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all words delimited and enclosed by single spaces, and the spaces' offsets."""
        keep_mask = self._inside.copy()
        keep_mask[self.starts + self.lengths] = True
        data = np.concatenate([np.array([_SPACE], np.uint8), self._data[keep_mask]])
        return data, np.concatenate([[0], (self.lengths + 1).cumsum()])

    def code_points(self, text_index: int, byte_positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets from the start of a text."""
        start, end = self._offsets[text_index : text_index + 2]
        continuation_offsets = np.flatnonzero(self._raw[start:end] & 0xC0 == 0x80)
        return (
            byte_positions
            - start
            - np.searchsorted(continuation_offsets, byte_positions - start)
        )
