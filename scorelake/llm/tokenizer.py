"""Text encoding and token counting with a SentencePiece model or a ``tokenizers`` file."""

import hashlib
import os
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column

from scorelake.llm.arrays import to_utf8_buffers
from scorelake.llm.batches import make_text_udf

_SPACE_MARK = "▁"
# Probe for detecting normalisation: any common normaliser would change this text.
_PROBE_TEXT = " A  b\t\xa0\x01\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\n "
_IS_UTF8_START_BYTE = np.arange(256) & 0xC0 != 0x80
_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 100


class Tokenizer:
    """A tokenizer loaded from a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.

    The file is read on the driver and serialised with the tasks. Counts exclude BOS, EOS and padding
    tokens and are never truncated. ``version`` hashes the file and the library name and version.
    """

    def __init__(self, path: str | Path):
        path = Path(path)
        if path.suffix not in _COUNTERS:
            raise ValueError(f"Expected a .model or .json file: {path}")
        self._vocabulary = path.read_bytes()
        self._counter = _COUNTERS[path.suffix]
        library_id = (
            f"{self._counter.library} {version(self._counter.library)} ".encode()
        )
        self.version = hashlib.sha256(library_id + self._vocabulary).hexdigest()

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name))

    def encode(self, text: Column) -> Column:
        """Return the token ids for a non-null text column."""
        counter = self._counter(self._vocabulary)

        def encode_batch(texts: pa.Array) -> pa.Array:
            return pa.array(counter.encode(texts), pa.list_(pa.int32()))

        return make_text_udf(encode_batch, "array<int>")(text)

    def count(self, text: Column) -> Column:
        """Return the token count for a non-null text column."""
        return make_text_udf(self._counter(self._vocabulary), "bigint")(text)


class _JsonCounter:
    library = "tokenizers"

    def __init__(self, vocabulary: bytes):
        self._vocabulary = vocabulary

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_buffer(self._vocabulary)
        model.no_truncation()
        model.no_padding()
        return model

    def encode(self, texts: pa.Array) -> list[list[int]]:
        return [
            self._model.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(len, self.encode(texts)), pa.int64())


class _SentencePieceCounter:
    """Counts SentencePiece tokens, caching the count of each distinct word within a task.

    A token cannot span a byte pair that appears in no vocabulary piece, so text can be split at such
    pairs and the segment counts sum to the exact total. This does not hold for models that normalise
    text or merge unknown characters, so those fall back to encoding the full text.
    """

    library = "sentencepiece"

    def __init__(self, vocabulary: bytes):
        self._vocabulary = vocabulary
        self._memo: dict[bytes, int] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> list[list[int]]:
        return self._model.encode(texts.to_pylist(), num_threads=1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._cuts is None or not self._fence:
            return pa.array(map(len, self.encode(texts)), pa.int64())

        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise("", normalized, " ")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(_byte_pairs(data))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        counts = self._count_parts(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        totals = np.add.reduceat(
            counts[segments.indices], np.searchsorted(boundaries, offsets[:-1])
        )
        return pa.array(np.where(np.diff(offsets) > 1, totals, 0))

    def _count_parts(self, segments: list[bytes]) -> np.ndarray:
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        misses = [segment for segment in segments if segment not in self._memo]
        encoded = self._model.encode(
            [self._fence + segment for segment in [b"", *misses]], num_threads=1
        )
        self._memo.update(
            zip(misses, (len(ids) - len(encoded[0]) for ids in encoded[1:]))
        )
        self._memo_bytes += sum(map(len, misses)) + _CACHE_ENTRY_BYTES * len(misses)
        return np.fromiter(map(self._memo.get, segments), np.int64, len(segments))

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._vocabulary)

    @cached_property
    def _fence(self) -> bytes:
        """A non-merging sentinel character that separates a segment from the dummy prefix space."""
        sentinels = np.flatnonzero(
            self._cuts.reshape(256, 256)[:128, _IS_UTF8_START_BYTE].all(axis=1)
        )
        return bytes(sentinels[:1].tolist())

    @cached_property
    def _cuts(self) -> np.ndarray | None:
        """A mask of the byte pairs that are safe split points, or None if splitting is unsupported."""
        model = self._model
        preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARK
        )
        if not (preserves_text and model.is_byte(model.piece_to_id("<0x00>"))):
            return None
        pieces = model.id_to_piece(
            [i for i in range(len(model)) if not model.is_byte(i)]
        )
        data, offsets = to_utf8_buffers(
            pc.replace_substring(pa.array(pieces), _SPACE_MARK, " ")
        )
        can_split = np.tile(_IS_UTF8_START_BYTE, 256)
        can_split[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False
        return can_split


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


_COUNTERS = {".model": _SentencePieceCounter, ".json": _JsonCounter}
