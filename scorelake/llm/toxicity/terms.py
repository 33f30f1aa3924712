"""Extract terms (words and their stems) from text and mine those that indicate toxicity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from scorelake.llm.arrays import KeySet
from scorelake.llm.batches import chunk_slices
from scorelake.llm.words import Words
from scorelake.storage.scratch import temporary

STEM_BYTES = (4, 5, 6, 7, 8)
TERMS_PER_WORD = len(STEM_BYTES) + 1

_NO_TERM = np.uint64(0)
_TERM_STATS_SCHEMA = (
    "term bigint, weight double, toxic_weight double, toxic_texts double"
)


def extract_terms(words: Words) -> np.ndarray:
    """Return the keys of each word and its strictly shorter stems, padded to `TERMS_PER_WORD`."""
    stems = [
        np.where(words.lengths > size, words.stems(size), _NO_TERM)
        for size in STEM_BYTES
    ]
    return np.stack([words.hashes, *stems], axis=1).ravel()


def damped_term_frequency(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled (sublinear) term frequencies from per-text term counts."""
    return np.log2(1 + counts)


def mine_toxic_terms(
    examples_df: DataFrame, max_terms: int, min_precision: float, min_evidence: float
) -> KeySet:
    """Return up to ``max_terms`` terms with the strongest evidence of toxicity.

    ``examples_df`` has ``text`` and ``toxic`` (probability) columns. A term's precision is the
    fraction of its weight that comes from toxic texts. Its evidence is the log-likelihood ratio of
    that precision against the base rate over all terms. Terms seen in only one text never qualify.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("weight", "toxic_weight", "toxic_texts")
    ]
    partial_stats_df = examples_df.select("text", "toxic").mapInArrow(
        _compute_term_stats, _TERM_STATS_SCHEMA
    )
    with temporary(
        examples_df.sparkSession, partial_stats_df.groupBy("term").agg(*sum_exprs)
    ) as stats_df:
        total_weight, toxic_weight, _ = stats_df.agg(*sum_exprs).fillna(0).first()
        base_rate = (toxic_weight + 1) / (total_weight + 2)
        precision = col("toxic_weight") / (col("weight") + 1e-6)
        evidence = col("weight") * (
            precision * log(precision / base_rate)
            + (1 - precision) * log((1 - precision) / (1 - base_rate))
        )
        top_terms_df = (
            stats_df.filter(
                (col("toxic_texts") > 1.5) & (precision > max(min_precision, base_rate))
            )
            .filter(evidence >= min_evidence)
            .orderBy(F.round(evidence, 6).desc(), "term")
            .limit(max_terms)
        )
        return KeySet(top_terms_df.toArrow()["term"].to_numpy())


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], limit=1 << 20):
            words = Words(batch["text"][chunk])
            terms_by_text = np.split(
                extract_terms(words), words.firsts[1:-1] * TERMS_PER_WORD
            )
            keys, counts = zip(
                *(
                    np.unique(text_terms, return_counts=True)
                    for text_terms in terms_by_text
                )
            )
            p_toxic = np.repeat(batch["toxic"][chunk].to_numpy(), list(map(len, keys)))
            weights = damped_term_frequency(np.concatenate(counts))
            terms, term_indices = np.unique(np.concatenate(keys), return_inverse=True)
            columns = {
                "term": terms.view(np.int64),
                "weight": np.bincount(term_indices, weights).astype(float),
                "toxic_weight": np.bincount(term_indices, weights * p_toxic).astype(
                    float
                ),
                "toxic_texts": np.bincount(term_indices, p_toxic).astype(float),
            }
            yield pa.record_batch(columns).filter(terms != _NO_TERM)
