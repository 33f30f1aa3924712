"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false
positives, which only cost time, but never false negatives. Trigrams are lower-case ASCII.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Pattern positions with more possible trigrams than this are not selective enough to query.
_MAX_CHOICES = 8
_UNKNOWN_SUFFIXES = frozenset([""])


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Always true if there are none."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is needed."""
    return _sequence_query(syntax.parse(pattern), _UNKNOWN_SUFFIXES)[0]


def trigrams_of(query: Query) -> set[str]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    subqueries = frozenset(subqueries) - {MATCH_ALL}
    return next(iter(subqueries)) if len(subqueries) == 1 else AllOf(subqueries)


def _any_of(subqueries: Iterable[Query]) -> Query:
    subqueries = frozenset(subqueries)
    if MATCH_ALL in subqueries:
        return MATCH_ALL
    return next(iter(subqueries)) if len(subqueries) == 1 else AnyOf(subqueries)


def _sequence_query(
    nodes: Iterable[tuple], suffixes: frozenset[str]
) -> tuple[Query, frozenset[str]]:
    """Return the query for a sequence of regex nodes, along with the updated suffixes.

    The suffixes are all possible endings of the match so far, each holding up to two known trailing
    characters.
    """
    queries = []
    for node in nodes:
        query, suffixes = _node_query(node, suffixes)
        queries.append(query)
    return _all_of(queries), suffixes


def _node_query(node: tuple, suffixes: frozenset[str]) -> tuple[Query, frozenset[str]]:
    match node:
        case syntax.LITERAL, _:
            return _character_query([node], suffixes)
        case syntax.IN, members:
            return _character_query(members, suffixes)
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _sequence_query(body, suffixes)
        case syntax.BRANCH, (_, branches):
            queries, branch_suffixes = zip(
                *(_sequence_query(branch, suffixes) for branch in branches)
            )
            return _any_of(queries), frozenset().union(*branch_suffixes)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ):
            n_unrolled = min(min_count, 3)
            query, suffixes = _sequence_query(list(body) * n_unrolled, suffixes)
            if max_count > n_unrolled:
                suffixes |= _sequence_query(
                    body, suffixes if max_count == n_unrolled + 1 else _UNKNOWN_SUFFIXES
                )[1]
            return query, suffixes
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return MATCH_ALL, suffixes
    return MATCH_ALL, _UNKNOWN_SUFFIXES


def _character_query(
    members: list[tuple], suffixes: frozenset[str]
) -> tuple[Query, frozenset[str]]:
    code_points: set[int] = set()
    for member in members:
        match member:
            case syntax.LITERAL, code_point if code_point < 0x80:
                code_points.add(code_point)
            case syntax.RANGE, (low, high) if high < 0x80:
                code_points.update(range(low, high + 1))
            case _:
                return MATCH_ALL, _UNKNOWN_SUFFIXES
    chars = {chr(code_point).lower() for code_point in code_points}
    if len(chars) > _MAX_CHOICES:
        return MATCH_ALL, _UNKNOWN_SUFFIXES
    ngrams = {suffix + char for suffix in suffixes for char in chars}
    is_selective = len(ngrams) <= _MAX_CHOICES and all(
        len(ngram) == 3 for ngram in ngrams
    )
    return _any_of(ngrams) if is_selective else MATCH_ALL, frozenset(
        ngram[-2:] for ngram in ngrams
    )
