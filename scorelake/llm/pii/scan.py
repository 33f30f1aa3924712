"""Document-level PII detection and masking, combining the regex patterns and the tagger."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from scorelake.llm.arrays import repeat_indices
from scorelake.llm.batches import make_text_udf
from scorelake.llm.columns import SPANS_TYPE, temp_column_name, sanitize_text
from scorelake.llm.pii.examples import build_labelled_examples
from scorelake.llm.pii.network import (
    OUTSIDE_TAG,
    PADDING_SYMBOL,
    NUM_TAGS,
    Weights,
    emission_scores,
    encode,
    viterbi,
)
from scorelake.llm.pii.patterns import (
    KINDS,
    Span,
    sort_spans,
    is_plausible,
    pattern_spans,
)
from scorelake.llm.pii.training import train
from scorelake.operators.frames import with_column_evaluated_once

# Each window is a core plus a margin on either side, so adjacent windows overlap by two margins.
WINDOW_CORE_SIZE = 320
WINDOW_MARGIN = 24

_FORCED_TAG_SCORE = 1e4
_WINDOW_BATCH_SIZE = 1024
_CHUNK_BYTES = 4 << 20
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_RESULT_ARROW_TYPE = pa.struct(
    [
        ("pattern_spans", _SPANS_ARROW_TYPE),
        ("spans", _SPANS_ARROW_TYPE),
        ("masked", pa.string()),
    ]
)
_RESULT_TYPE = (
    f"struct<pattern_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}, masked: string>"
)


def find_pii(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add the ``pattern_spans``, ``spans`` and ``masked_text`` columns without a shuffle.

    ``spans`` holds the pattern matches, plus the tagger predictions that overlap none of them and
    pass validation. Offsets are zero-based code points with an exclusive end, and spans are sorted
    by start and then by kind. In ``masked_text`` each span, or group of overlapping spans, is
    replaced by a placeholder such as ``[EMAIL]``. Null or empty text has no spans and is unchanged.

    Rows are processed independently, without truncation or deduplication. Empty input produces
    empty output. Other columns are preserved unless their names collide with an output column.

    If ``weights`` is omitted, a tagger is first trained on examples generated from ``docs`` by
    `build_labelled_examples`.
    """
    if weights is None:
        weights = train(build_labelled_examples(docs))
    result_col = temp_column_name(docs, "found")
    scan_udf = make_text_udf(partial(_scan, weights), _RESULT_TYPE, _CHUNK_BYTES)
    output_cols = {
        "pattern_spans": col(result_col).pattern_spans,
        "spans": col(result_col).spans,
        "masked_text": coalesce(col(result_col).masked, "text"),
    }
    return (
        with_column_evaluated_once(docs, result_col, scan_udf(sanitize_text()))
        .withColumns(output_cols)
        .drop(result_col)
    )


def _scan(weights: Weights, texts: pa.Array) -> pa.Array:
    predictions = predict_spans(weights, texts)
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    results = [([], [], None)] * len(texts)
    for index, predicted_spans in enumerate(predictions):
        if predicted_spans or may_match[index]:
            text = texts[index].as_py()
            regex_spans = pattern_spans(text)
            is_matched = np.zeros(len(text), bool)
            for span in regex_spans:
                is_matched[span.start : span.end] = True
            tagger_spans = [
                Span(kind, start, end)
                for kind, start, end in predicted_spans
                if not is_matched[start:end].any()
                and is_plausible(kind, text[start:end])
            ]
            spans = sort_spans(regex_spans + tagger_spans)
            results[index] = (
                regex_spans,
                spans,
                masked(text, spans) if spans else None,
            )
    return pa.array(results, _RESULT_ARROW_TYPE)


def masked(text: str, spans: list[Span]) -> str:
    """Replace sorted spans with placeholders. Overlapping spans share the first placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def predict_spans(weights: Weights, texts: pa.Array) -> list[list[Span]]:
    """Return the tagger's predicted spans for each text, without truncation.

    Each sliding window is first decoded independently. Each run of consecutive windows with a
    prediction is then decoded again as one sequence, taking each character's scores from the window
    where it is most central. Spans that cross window boundaries are neither split nor duplicated.
    """
    symbols, offsets = encode(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_CORE_SIZE)
    text_idx, window_idx = repeat_indices(window_counts)

    # Pad between texts, so that a prediction never depends on adjacent texts in the chunk.
    padded_offsets = np.concatenate(
        [[0], (window_counts * WINDOW_CORE_SIZE + WINDOW_MARGIN).cumsum()]
    )
    padded = np.full(
        padded_offsets[-1] + WINDOW_CORE_SIZE + 2 * WINDOW_MARGIN,
        PADDING_SYMBOL,
        np.uint8,
    )
    for padded_start, start, end in zip(
        padded_offsets + WINDOW_MARGIN, offsets, offsets[1:]
    ):
        padded[padded_start : padded_start + end - start] = symbols[start:end]
    windows = sliding_window_view(padded, WINDOW_CORE_SIZE + 2 * WINDOW_MARGIN)[
        padded_offsets[text_idx] + window_idx * WINDOW_CORE_SIZE
    ]

    tags = np.zeros((len(windows), WINDOW_CORE_SIZE), np.int8)
    tagged_idx, scores = _windows_with_tags(weights, windows)
    # Force the outside tag at positions past the end of the text.
    is_padding = (
        np.arange(WINDOW_CORE_SIZE)[:, None]
        >= (lengths[text_idx] - window_idx * WINDOW_CORE_SIZE)[tagged_idx]
    )
    scores[:, OUTSIDE_TAG] += _FORCED_TAG_SCORE * is_padding
    run_starts = np.flatnonzero(
        (np.diff(tagged_idx, prepend=-2) > 1) | (window_idx[tagged_idx] == 0)
    )
    run_lengths = np.diff(run_starts, append=len(tagged_idx))
    for run_length in np.unique(run_lengths):
        runs = np.arange(run_length)[:, None] + run_starts[run_lengths == run_length]
        run_scores = np.concatenate([scores[:, :, indices] for indices in runs])
        decoded = viterbi(run_scores, weights.transitions).reshape(
            run_length, WINDOW_CORE_SIZE, -1
        )
        tags[tagged_idx[runs]] = decoded.swapaxes(1, 2)

    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    window_ends = window_counts.cumsum()
    for index in np.unique(text_idx[tagged_idx]):
        text_tags = tags[
            window_ends[index] - window_counts[index] : window_ends[index]
        ].ravel()
        boundaries = np.flatnonzero(
            np.diff(text_tags, prepend=OUTSIDE_TAG, append=OUTSIDE_TAG)
        ).tolist()
        span_ranges = (
            pair for pair in pairwise(boundaries) if text_tags[pair[0]] != OUTSIDE_TAG
        )
        spans[index] = [
            Span(KINDS[text_tags[start] - 1], start, end) for start, end in span_ranges
        ]
    return spans


def _windows_with_tags(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and core emission scores of windows whose best path contains a span."""
    tagged_idx = [np.zeros(0, np.int64)]
    core_scores = [np.zeros((WINDOW_CORE_SIZE, NUM_TAGS, 0), np.float32)]
    for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        scores = emission_scores(
            weights, windows[batch_start : batch_start + _WINDOW_BATCH_SIZE].T.copy()
        )
        local_idx = np.flatnonzero(viterbi(scores, weights.transitions).any(axis=0))
        tagged_idx.append(batch_start + local_idx)
        core_scores.append(scores[WINDOW_MARGIN:-WINDOW_MARGIN, :, local_idx])
    return np.concatenate(tagged_idx), np.concatenate(core_scores, axis=2)
