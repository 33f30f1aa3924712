"""Queries that run each corpus operator on a full table and return a row-level report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from scorelake.llm import packing, quality, tables, urls
from scorelake.llm.columns import array_length, sanitize_text
from scorelake.llm.contamination.scan import find_contamination
from scorelake.llm.licenses.scan import find_licenses
from scorelake.llm.near_duplicates.classes import label_duplicates
from scorelake.llm.pii import patterns
from scorelake.llm.pii.scan import find_pii
from scorelake.llm.secrets import scan as secrets
from scorelake.llm.token_counts import count_tokens
from scorelake.llm.tokenizer import Tokenizer
from scorelake.llm.toxicity import model as toxicity
from scorelake.operators.frames import any_of, create_single_row_df
from scorelake.storage.scratch import create_scratch_dir

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# The host, path and verdict of each URL rule.
URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    scanned_df = secrets.find_secrets(tables.read_documents(spark, data_dir))
    base_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return scanned_df.select("doc_id", *_span_report(base_spans, col("secrets"), kinds))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL. Pages that match no rule are allowed."""
    rule_rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = (
        create_single_row_df(spark)
        .select(inline(rule_rows))
        .toDF("host", "path", "verdict")
    )
    verdicts_df = urls.apply_url_rules(tables.read_pages(spark, data_dir), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without ``cache_dir``, the cache starts empty."""
    docs = tables.read_documents(spark, data_dir)
    byte_counts_df = docs.withColumn(
        "n_bytes", octet_length(sanitize_text()).cast("bigint")
    )
    cache_dir = cache_dir or create_scratch_dir(spark, "token-counts")
    token_counts_df = count_tokens(
        byte_counts_df, Tokenizer.named(TOKENIZER_FILE), cache_dir
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation split (one third, by hash)."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained without the held-out labels."""
    docs = tables.read_documents(spark, data_dir)
    model = toxicity.train(
        docs, tables.read_labels(spark, data_dir).filter(~is_held_out())
    )
    scored_df = toxicity.score(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into training sequences, with one row per document segment."""
    n_tokens = Tokenizer.named(TOKENIZER_FILE).count(sanitize_text())
    return packing.pack_documents(
        tables.read_documents(spark, data_dir).withColumn("n_tokens", n_tokens)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base metrics, whether it fails a base rule, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.apply_rules(
        tables.read_documents(spark, data_dir), report=metric_names
    )
    metric_cols = {name: col(name) for name in metric_names}
    base_failed = any_of(rule.rejects(metric_cols) for rule in quality.BASE_RULES)
    return quality_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs = tables.read_documents(spark, data_dir)
    benchmark_df = tables.read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        array_length("hit_words").alias("n_hit"),
        array_length("item_ids").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern matches."""
    scanned_df = find_pii(tables.read_documents(spark, data_dir))
    report_cols = _span_report(col("pattern_spans"), col("spans"), patterns.KINDS)
    return scanned_df.select("doc_id", *report_cols)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id and size of each document's cluster of exact and near duplicates."""
    labelled_df = label_duplicates(tables.read_documents(spark, data_dir))
    return labelled_df.select("doc_id", "class_id", "class_size")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's licence and list the spans of matched licence texts and notices."""
    scanned_df = find_licenses(tables.read_documents(spark, data_dir))
    spans = _format_spans(col("matches"), "license").alias("spans")
    return scanned_df.select("doc_id", "license", "category", "coverage", spans)


def _span_report(
    base_spans: Column, spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return array_length(F.filter(base_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    base_digest = sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_spans, kinds), base_digest, _format_spans(spans).alias("spans")]


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return concat_ws(",", entries)
