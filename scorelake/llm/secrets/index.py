"""An inverted index from trigrams to documents, with support for Boolean queries.

Posting lists are stored as bitmaps over blocks of 64 consecutive ids and intersected per block with
bitwise operations. This avoids collecting a full posting list, even for a trigram that occurs in
every document.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    try_element_at,
    zeroifnull,
)

from scorelake.llm.columns import sanitize_text
from scorelake.llm.frames import bit
from scorelake.llm.secrets.trigrams import AllOf, Query, trigrams_of


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build a case-insensitive index of the given trigrams, or of all ASCII trigrams by default.

    In each row, bit ``i`` of the ``docs`` column is set if document ``64 * block + i`` contains
    ``trigram``. A full index can be stored, sorted by trigram, and reused for rules added later.
    Documents with a null id are excluded.
    """
    trigram_pattern = (
        r"[\x00-\x7F]{3}"
        if trigrams is None
        else _alternation_pattern(sorted(trigrams))
    )
    matches = regexp_extract_all(
        sanitize_text(), lit(f"(?i)(?=({trigram_pattern}))"), 1
    )
    doc_id = col("doc_id").cast("bigint")
    return (
        docs.filter(doc_id.isNotNull())
        .select("doc_id", explode(array_distinct(matches)).alias("trigram"))
        .groupBy(
            lower("trigram").alias("trigram"), shiftright(doc_id, 6).alias("block")
        )
        .agg(bit_or(bit(doc_id)).alias("docs"))
    )


def _alternation_pattern(literals: list[str]) -> str:
    """Build a trie regex from sorted, equal-length strings, so each prefix is tried only once."""
    if literals == [""]:
        return ""
    branches = [
        rf"\x{ord(first_char):02X}"
        + _alternation_pattern([literal[1:] for literal in group])
        for first_char, group in groupby(literals, key=lambda literal: literal[0])
    ]
    return (
        f"(?:{'|'.join(branches)})"
        if len(branches) > 1
        else "".join(branches) or "(?!)"
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``doc_id``, with the names of the matched queries in ``satisfies``.

    Every query must require at least one trigram.
    """
    trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    postings = map_from_entries(collect_list(struct("trigram", "docs"))).alias(
        "postings"
    )
    blocks_df = (
        index.filter(col("trigram").isin(trigrams)).groupBy("block").agg(postings)
    )

    query_bitmaps = map_from_arrays(
        lit(list(queries)).cast("array<string>"),
        array(*map(_query_bitmap, queries.values())).cast("array<bigint>"),
    )
    bit_positions = explode(sequence(lit(0), lit(63))).alias("place")
    matched_queries = map_filter(
        "answers", lambda _, bitmap: bit_get(bitmap, "place") == 1
    )
    return (
        blocks_df.select("block", query_bitmaps.alias("answers"))
        .select("*", bit_positions)
        .select(
            (shiftleft("block", 6) + col("place")).alias("doc_id"),
            map_keys(matched_queries).alias("satisfies"),
        )
        .filter(size("satisfies") > 0)
    )


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return zeroifnull(try_element_at("postings", lit(query)))
    bitwise_op = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
    return reduce(bitwise_op, map(_query_bitmap, query.parts))
