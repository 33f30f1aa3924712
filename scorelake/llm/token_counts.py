"""Cached token counting, so that a tokenizer never encodes the same text twice."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scorelake.llm.columns import sha256_digest, temp_column_name, sanitize_text
from scorelake.llm.frames import split_by_bloom_filter
from scorelake.llm.tokenizer import Tokenizer
from scorelake.operators.joins import lookup
from scorelake.storage.commits import AppendTable
from scorelake.storage.scratch import temporary


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text (0 for null or empty text).

    The cache is keyed by tokenizer version and content digest. The content is the text after
    replacing null with an empty string and applying ``normalize``. Cache misses are deduplicated,
    encoded and appended in one atomic commit, so an interrupted run leaves the cache unchanged.
    Concurrent runs with the same cache and tokenizer are not supported.

    Long texts are never truncated, duplicate rows each get a count, and empty input returns no rows.
    An existing ``n_tokens`` column is overwritten; other columns are preserved, including nulls.
    """
    spark = docs.sparkSession
    cache = AppendTable(
        spark, f"{cache_dir}/{tokenizer.version}", "digest binary, n_tokens bigint"
    )
    content = normalize(sanitize_text())
    contents_df = docs.select(
        sha256_digest(content).alias("digest"), content.alias("content")
    )

    uncached_df = (
        contents_df.select("digest").distinct().join(cache.read(), "digest", "anti")
    )
    with temporary(spark, uncached_df) as misses_df:
        if not misses_df.isEmpty():
            # Duplicates are dropped map-side before the shuffle, which the join then reuses.
            candidates_df, _ = split_by_bloom_filter(contents_df, misses_df, "digest")
            new_contents_df = candidates_df.dropDuplicates(["digest"]).join(
                misses_df, "digest", "semi"
            )
            cache.commit(
                new_contents_df.withColumn("n_tokens", tokenizer.count(col("content")))
            )

    join_key = temp_column_name(docs, "digest")
    count_col = temp_column_name(docs, "count")
    joined_df = lookup(
        docs.withColumn(join_key, sha256_digest(content)),
        cache.read().toDF(join_key, count_col),
        [join_key],
    )
    return joined_df.withColumn("n_tokens", col(count_col)).drop(join_key, count_col)
