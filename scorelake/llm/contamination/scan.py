"""Measure each document's n-gram overlap with a benchmark."""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    when,
    xxhash64,
)

from scorelake.llm.arrays import repeat_indices, to_list_array, to_utf8_buffers
from scorelake.llm.batches import to_struct_array, make_text_udf
from scorelake.llm.columns import (
    ascii_lower,
    array_length,
    sha256_digest,
    let,
    temp_column_name,
    sanitize_text,
    word_ngrams,
)
from scorelake.llm.contamination.wu_manber import PatternSet
from scorelake.llm.frames import sparse_left_join
from scorelake.llm.words import Words
from scorelake.operators.frames import with_column_evaluated_once
from scorelake.storage.scratch import materialize, temporary

WINDOW_SIZE = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 48 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RESULT_TYPE = "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
_BYTES_PER_ENTRY = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` columns.

    A word is a sequence of ASCII letters (case-insensitive), digits and non-ASCII characters.
    Documents are searched for every n-gram of ``window`` words in each benchmark item's ``text``;
    shorter items must match in full. ``hit_words`` holds the zero-based positions of the document
    words covered by any match, and ``item_ids`` holds the matched items as sorted, distinct
    strings. A document is contaminated if it has hits and they cover at least ``min_hit_percent``
    percent of its words.

    Null or empty text has no words, in both documents and items. An item with a null ``item_id``
    produces hits but is not listed, and duplicate items are listed once. Every document is searched
    in full, including long and duplicate ones. An empty corpus gives no rows, and an empty
    benchmark gives no hits. Other columns pass through unless a result column overwrites them.

    The benchmark is split by size into blocks of about ``block_bytes``. Each block is broadcast and
    requires one scan of the corpus. With a single block, the corpus is not shuffled.
    """
    first_udf, *extra_udfs = _iter_block_searches(benchmark, window, block_bytes)
    result_col, key, extra_col = (
        temp_column_name(docs, label) for label in ("found", "digest", "more")
    )
    block_results = array(result_col)
    if extra_udfs:
        texts = docs.select(
            sha256_digest(sanitize_text()).alias(key), sanitize_text().alias("text")
        )
        scans = (
            with_column_evaluated_once(texts, result_col, udf(col("text")))
            for udf in extra_udfs
        )
        hits = reduce(DataFrame.union, scans).filter(
            size(col(result_col).hit_words) > 0
        )
        hits_by_text = materialize(
            hits.groupBy(key).agg(collect_set(result_col).alias(extra_col))
        )
        docs = sparse_left_join(
            docs.withColumn(key, sha256_digest(sanitize_text())), hits_by_text, key
        )
        block_results = concat(block_results, coalesce(extra_col, array()))

    merged = {
        name: sort_array(array_distinct(flatten(block_results[name])))
        for name in ("hit_words", "item_ids")
    }
    n_hits = array_length("hit_words")
    return (
        with_column_evaluated_once(docs, result_col, first_udf(sanitize_text()))
        .withColumns({"n_words": col(result_col).n_words, **merged})
        .withColumn(
            "contaminated",
            (n_hits > 0) & (100 * n_hits >= min_hit_percent * col("n_words")),
        )
        .drop(result_col, key, extra_col)
    )


def _iter_block_searches(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Callable[[Column], Column]]:
    """Yield a search UDF for each block of benchmark n-grams. Always yields at least one."""
    spark = benchmark.sparkSession

    def build_ngrams(words: Column) -> Column:
        n = least(size(words), lit(window))
        return when(n > 0, word_ngrams(words, n))

    ngrams = let(
        regexp_extract_all(ascii_lower(sanitize_text()), lit(_WORD_PATTERN), 0),
        build_ngrams,
    )
    exploded = benchmark.select(
        col("item_id").cast("string"), explode(ngrams).alias("window")
    )
    # Pad each pattern with spaces so that it only matches on word boundaries.
    pattern = concat(lit(" "), "window", lit(" ")).alias("pattern")
    with temporary(spark, exploded.select(pattern, "item_id").distinct()) as entries:
        entry_bytes = (
            octet_length(concat_ws("", "pattern", "item_id")) + _BYTES_PER_ENTRY
        )
        n_blocks = math.ceil(
            (entries.agg(F.sum(entry_bytes)).first()[0] or 1) / block_bytes
        )
        for block in range(n_blocks):
            block_rows = entries.filter(
                pmod(xxhash64("pattern", "item_id"), n_blocks) == block
            )
            table = block_rows.groupBy("pattern").agg(
                collect_list("item_id").alias("item_ids")
            )
            broadcast_table = spark.sparkContext.broadcast(table.toArrow())
            yield make_text_udf(_BlockSearcher(broadcast_table), _RESULT_TYPE)


class _BlockSearcher:
    """Matches chunks of texts against a broadcast table of patterns and their item IDs."""

    def __init__(self, block: Broadcast):
        self._block = block

    @cached_property
    def _patterns(self) -> PatternSet:
        return PatternSet(
            *to_utf8_buffers(self._block.value["pattern"].combine_chunks())
        )

    @cached_property
    def _item_ids(self) -> pa.ListArray:
        return self._block.value["item_ids"].combine_chunks()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ascii_only=True)
        data, space_offsets = words.spaced()
        byte_starts, pattern_ids = self._patterns.find(data)
        starts = np.searchsorted(space_offsets, byte_starts)
        ends = np.searchsorted(
            space_offsets, byte_starts + self._patterns.lengths[pattern_ids] - 1
        )
        text_ids = words.text_of(starts)
        valid = np.flatnonzero(ends <= words.firsts[text_ids + 1])
        valid = valid[np.argsort(text_ids[valid])]
        starts, ends, text_ids, pattern_ids = (
            a[valid] for a in (starts, ends, text_ids, pattern_ids)
        )

        match_indices, word_offsets = repeat_indices(ends - starts)
        hits = np.unique(starts[match_indices] + word_offsets)
        hit_text_ids = words.text_of(hits)
        positions = (hits - words.firsts[hit_text_ids]).astype(np.int32)

        item_ids = [[]] * len(texts)
        matched_text_ids, boundaries = np.unique(text_ids, return_index=True)
        for text_id, text_pattern_ids in zip(
            matched_text_ids, np.split(pattern_ids, boundaries[1:])
        ):
            item_ids[text_id] = pc.unique(
                self._item_ids.take(np.unique(text_pattern_ids)).flatten()
            ).to_pylist()
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(positions, hit_text_ids, len(texts)),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )
