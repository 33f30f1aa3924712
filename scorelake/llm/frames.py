"""Sampling and join helpers that avoid shuffling the full corpus."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from scorelake.llm.columns import temp_column_name, sanitize_text
from scorelake.operators.joins import lookup

FILTER_WORDS = 1 << 20


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct texts, or all of them if the corpus is smaller.

    Sampling is hash-based, so the result does not depend on partitioning.
    """
    hash_range = 1 << 48
    fraction = size / max(docs.count(), 1)
    texts = docs.select(sanitize_text().alias("text"))
    return texts.filter(
        pmod(xxhash64("text"), hash_range) < fraction * hash_range
    ).distinct()


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for a materialized table's keys.

    Broadcasts a Bloom filter to avoid shuffling ``rows``. The filter has at most `FILTER_WORDS`
    rows regardless of the table's size, so it saturates beyond roughly ten million keys and the
    false positive rate rises.
    """
    word_col = temp_column_name(rows, "word")
    bits_col = temp_column_name(rows, "bits")
    key_hash = xxhash64(key)
    word_index = key_hash.bitwiseAND(FILTER_WORDS - 1)
    mask = reduce(
        Column.bitwiseOR, (bit(shiftright(key_hash, shift)) for shift in (40, 46, 52))
    )

    keys = table.select(col(key).cast(rows.select(key).schema[0].dataType))
    bloom = keys.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    joined = rows.join(broadcast(bloom), word_index == col(word_col), "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).drop(word_col, bits_col), joined.filter(
        ~may_match
    ).drop(word_col, bits_col)


def sparse_left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows to a materialized table that matches only a few of them.

    Rows ruled out by a Bloom filter bypass the shuffle.
    """
    candidates, unmatched = split_by_bloom_filter(rows, table, key)
    nulls = [
        lit(None).cast(field.dataType) for field in table.schema if field.name != key
    ]
    return lookup(candidates, table, [key]).union(unmatched.select("*", *nulls))


def bit(position: Column) -> Column:
    """Return a bigint mask with only bit ``position`` (modulo 64) set."""
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, position.bitwiseAND(63).cast("int"))
