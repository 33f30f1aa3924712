"""Detect licenses in documents."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from scorelake.llm.arrays import KeySet
from scorelake.llm.batches import make_text_udf
from scorelake.llm.columns import sanitize_text
from scorelake.llm.licenses.patience import Pair, align
from scorelake.llm.licenses.templates import CATEGORIES, Template, standard_templates
from scorelake.llm.words import Words
from scorelake.operators.frames import with_column_evaluated_once

SEED_WORDS = 3

_MATCHES_TYPE = "array<struct<license: string, category: string, coverage: double, start: int, end: int>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Add all ``matches``, plus the primary match's ``license``, ``category`` and ``coverage``.

    Each match has those three fields, plus ``start`` and exclusive ``end`` offsets in code points.
    Coverage is the fraction of template words aligned with the text, ignoring case and punctuation.
    Alignment is attempted wherever the text shares three consecutive words with a template, and a
    match may be up to 25% longer than its template. Overlapping matches are resolved by best
    word-level fit, then by template order.

    The primary match is the most restrictive one, with ties broken by highest coverage and then
    earliest position. An "all rights reserved" notice is chosen only if no license matches, because
    many licenses begin with one. The three columns are null if there is no match, including for
    null or empty text.

    Each row is scanned independently and in full, including long and duplicate ones, without a
    shuffle. Empty input gives empty output. Other columns pass through unless a result column
    overwrites them.
    """
    matcher = _Matcher(standard_templates() if templates is None else templates)
    matched = with_column_evaluated_once(
        docs, "matches", make_text_udf(matcher, _MATCHES_TYPE)(sanitize_text())
    )
    category_order = lit(
        [category for category in CATEGORIES if category != "proprietary"]
    )

    def add_sort_key(match: Column) -> Column:
        sort_key = (
            array_position(category_order, match.category),
            match.coverage,
            -match.start,
        )
        return struct(*sort_key, match.alias("match"))

    primary = array_max(transform("matches", add_sort_key)).match
    return matched.withColumns(
        {name: primary[name] for name in ("license", "category", "coverage")}
    )


class _Alignment(NamedTuple):
    """A template aligned with words ``first`` to ``last``, inclusive. Better fits sort first."""

    misfit: int
    template: int
    first: int
    last: int
    coverage: float


class _Matcher:
    """Matches chunks of texts against a fixed list of templates."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = list(templates)
        words = Words(pa.array([template.text for template in templates], pa.string()))
        if (words.counts < SEED_WORDS).any():
            raise ValueError(f"A template needs at least {SEED_WORDS} words")
        self._words = [
            hashes.tolist() for hashes in np.split(words.hashes, words.firsts[1:-1])
        ]
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for tmpl_id, seeds in enumerate(words.shingles(SEED_WORDS)):
            for tmpl_pos, seed in enumerate(seeds.tolist()):
                self._places[seed].append((tmpl_id, tmpl_pos))
        self._seeds = KeySet(np.array(list(self._places), np.uint64))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        positions, seed_indices = self._seeds.find(words.runs(SEED_WORDS))
        candidate_starts: dict[int, dict[int, set[int]]] = defaultdict(
            lambda: defaultdict(set)
        )
        columns = (words.text_of(positions), positions, self._seeds.keys[seed_indices])
        for text_id, pos, seed in zip(*(column.tolist() for column in columns)):
            for tmpl_id, tmpl_pos in self._places[seed]:
                candidate_starts[text_id][tmpl_id].add(pos - tmpl_pos)

        matches = [[]] * len(texts)
        for text_id, starts_by_template in candidate_starts.items():
            alignments = [
                alignment
                for tmpl_id, starts in starts_by_template.items()
                for alignment in self._alignments(words, text_id, tmpl_id, starts)
            ]
            matches[text_id] = self._described(
                words, text_id, _remove_overlaps(alignments)
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _alignments(
        self, words: Words, text_id: int, tmpl_id: int, starts: set[int]
    ) -> Iterator[_Alignment]:
        """Yield the alignments around each candidate start that meet the minimum coverage."""
        tmpl_words = self._words[tmpl_id]
        min_coverage = self._templates[tmpl_id].min_coverage
        vocabulary = set(tmpl_words)
        padding = max(len(tmpl_words) // 4, 1)
        text_start, text_end = words.firsts[text_id : text_id + 2].tolist()
        for start in starts:
            offset = max(start - padding, text_start)
            window = words.hashes[
                offset : min(start + len(tmpl_words) + padding, text_end)
            ].tolist()
            if (
                sum(word in vocabulary for word in window) / len(tmpl_words)
                < min_coverage
            ):
                continue
            pairs = _densest_window(
                align(window, tmpl_words), len(tmpl_words) + len(tmpl_words) // 4
            )
            if pairs and len(pairs) / len(tmpl_words) >= min_coverage:
                first = offset + pairs[0][0]
                last = offset + pairs[-1][0]
                cost = len(tmpl_words) + (last - first + 1) - 3 * len(pairs)
                yield _Alignment(
                    cost, tmpl_id, first, last, len(pairs) / len(tmpl_words)
                )

    def _described(
        self, words: Words, text_id: int, alignments: list[_Alignment]
    ) -> list[tuple]:
        first_words = np.array([alignment.first for alignment in alignments], np.int64)
        last_words = np.array([alignment.last for alignment in alignments], np.int64)
        starts = words.code_points(text_id, words.starts[first_words]).tolist()
        ends = words.code_points(
            text_id, words.starts[last_words] + words.lengths[last_words]
        ).tolist()
        templates = (self._templates[alignment.template] for alignment in alignments)
        return [
            (template.license, template.category, alignment.coverage, start, end)
            for template, alignment, start, end in zip(
                templates, alignments, starts, ends
            )
        ]


def _densest_window(pairs: list[Pair], width: int) -> list[Pair]:
    """Return the largest group of pairs that fits in a window of ``width`` text words."""
    positions = np.array([pos for pos, _ in pairs], np.int64)
    counts = np.searchsorted(positions, positions + width) - np.arange(len(positions))
    return pairs[counts.argmax() :][: counts.max()] if pairs else []


def _remove_overlaps(alignments: list[_Alignment]) -> list[_Alignment]:
    selected, covered_positions = [], set()
    for alignment in sorted(alignments):
        span = range(alignment.first, alignment.last + 1)
        if covered_positions.isdisjoint(span):
            selected.append(alignment)
            covered_positions.update(span)
    return sorted(selected, key=lambda alignment: alignment.first)
