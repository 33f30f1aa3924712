"""Word sequence alignment based on the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) positions of aligned words, ascending in both sequences.

    Words that occur exactly once on each side are candidate anchors, and the longest subsequence
    with the same order on both sides is kept. The gaps between anchors are then aligned in the same
    way, since ambiguous words can become unique within a gap. Equal words adjacent to an anchor are
    matched directly. The common prefix and suffix of the full sequences are matched directly only
    if their lengths are equal, because otherwise the text may have been cut at any point.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    same_length = len(text) == len(template)
    while gaps:
        start, end, tmpl_start, tmpl_end = gaps.pop()
        match_prefix = same_length or start > 0
        match_suffix = same_length or end < len(text)
        while (
            match_prefix
            and start < end
            and tmpl_start < tmpl_end
            and text[start] == template[tmpl_start]
        ):
            pairs.append((start, tmpl_start))
            start, tmpl_start = start + 1, tmpl_start + 1
        while (
            match_suffix
            and start < end
            and tmpl_start < tmpl_end
            and text[end - 1] == template[tmpl_end - 1]
        ):
            end, tmpl_end = end - 1, tmpl_end - 1
            pairs.append((end, tmpl_end))
        if start == end or tmpl_start == tmpl_end:
            continue

        text_unique, tmpl_unique = _unique_word_positions(
            text, start, end
        ), _unique_word_positions(template, tmpl_start, tmpl_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, tmpl_unique[w])
                for w, pos in text_unique.items()
                if w in tmpl_unique
            ]
        )
        pairs += anchors
        for pos, tmpl_pos in anchors:
            gaps.append((start, pos, tmpl_start, tmpl_pos))
            start, tmpl_start = pos + 1, tmpl_pos + 1
        if anchors:
            gaps.append((start, end, tmpl_start, tmpl_end))
    return sorted(pairs)


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
