"""Toxicity model training and document scoring.

Labelling functions (LFs) vote on every document, and the label model estimates their accuracies from
the aggregated votes. It then assigns probabilistic labels to a sample for training a linear
classifier, which generalises to terms that no LF covers. Scores depend only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from scorelake.llm.batches import make_text_udf
from scorelake.llm.columns import sanitize_text
from scorelake.llm.frames import sample_texts
from scorelake.llm.toxicity.classifier import Classifier, fit_classifier
from scorelake.llm.toxicity.label_model import (
    MAX_LABELLING_FUNCTIONS,
    LabelModel,
    fit_label_model,
)
from scorelake.llm.toxicity.terms import mine_toxic_terms
from scorelake.llm.toxicity.voters import (
    LabellingFunction,
    compute_vote_masks,
    mined_labelling_functions,
    builtin_labelling_functions,
)
from scorelake.llm.words import Words
from scorelake.operators.frames import all_not_null, with_column_evaluated_once
from scorelake.storage.scratch import temporary

THRESHOLD = 0.7
MAX_LABELLED = 20_000
UNLABELLED_SAMPLE_SIZE = 10_000
LEXICON_SIZE = 1_000
VOCABULARY_SIZE = 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier, along with the labelling functions and label model used to train it."""

    voters: list[LabellingFunction]
    label_model: LabelModel
    classifier: Classifier


def train(
    docs: DataFrame,
    labels_df: DataFrame,
    lfs: Sequence[LabellingFunction] | None = None,
    max_labelled: int = MAX_LABELLED,
    n_unlabelled: int = UNLABELLED_SAMPLE_SIZE,
) -> ToxicityModel:
    """Train on a corpus, using ``toxic`` labels (0 or 1) for a subset of its ``doc_id`` values.

    Votes are aggregated over all documents. Term mining and classifier fitting use at most
    ``max_labelled`` labelled ids and about ``n_unlabelled`` additional texts, all sampled by hash.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. With no labels, only
    the hand-written labelling functions supervise training. With no documents, every score is 0.1.
    """
    spark = docs.sparkSession
    with temporary(
        spark, _sample_examples(docs, labels_df, max_labelled, n_unlabelled)
    ) as examples_df:
        labelled_df = examples_df.filter(col("toxic").isNotNull())
        lexicon = mine_toxic_terms(
            labelled_df, LEXICON_SIZE, min_precision=0.7, min_evidence=14
        )
        lfs = [
            *(builtin_labelling_functions() if lfs is None else lfs),
            *mined_labelling_functions(lexicon),
        ]
        label_model = _fit_corpus_label_model(lfs, docs, labelled_df)

        def compute_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(compute_vote_masks(lfs, texts)))

        soft_label = make_text_udf(compute_posterior, "double")("text")
        soft_labelled_df = examples_df.filter(col("toxic").isNull()).withColumn(
            "toxic", soft_label
        )
        with temporary(spark, soft_labelled_df) as materialized_df:
            train_df = labelled_df.unionByName(materialized_df)
            vocabulary = mine_toxic_terms(
                train_df, VOCABULARY_SIZE, min_precision=0.5, min_evidence=10
            )
            return ToxicityModel(lfs, label_model, fit_classifier(train_df, vocabulary))


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (from 0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Null or empty text gets the model's minimum score. Long text is never truncated, identical texts
    get the same score regardless of other columns, and empty input returns no rows. Existing output
    columns are overwritten; other columns are preserved. No shuffle is required.
    """
    score_udf = make_text_udf(model.classifier.scores, "double")
    scored_df = with_column_evaluated_once(docs, "score", score_udf(sanitize_text()))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_examples(
    docs: DataFrame, labels_df: DataFrame, max_labelled: int, n_unlabelled: int
) -> DataFrame:
    """Sample texts with their labels, if any, keeping one text per near-duplicate cluster.

    Without deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """
    sampled_labels_df = (
        labels_df.filter(all_not_null("doc_id", "toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = labelled_df.unionByName(
        sample_texts(docs, n_unlabelled), allowMissingColumns=True
    )
    minhash = make_text_udf(_min_shingle_hashes, "bigint")("text").alias("family")
    representative = F.max(struct("toxic", "text")).alias("first")
    return (
        texts_df.select("toxic", "text", minhash)
        .groupBy("family")
        .agg(representative)
        .select("first.*")
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    shingles = Words(texts).shingles(5)
    return pa.array(
        [hashes.view(np.int64).min() if len(hashes) else 0 for hashes in shingles],
        pa.int64(),
    )


def _fit_corpus_label_model(
    lfs: list[LabellingFunction], docs: DataFrame, labelled_df: DataFrame
) -> LabelModel:
    if len(lfs) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELLING_FUNCTIONS} voters are possible, the mined ones included"
        )
    vote_mask_udf = make_text_udf(
        lambda texts: pa.array(compute_vote_masks(lfs, texts)), "bigint"
    )
    texts_df = docs.select(sanitize_text().alias("text")).unionByName(
        labelled_df, allowMissingColumns=True
    )
    vote_counts = (
        texts_df.select(vote_mask_udf("text").alias("ballot"), "toxic")
        .groupBy("ballot", "toxic")
        .count()
    )
    # There are at most three rows for each of the 2 ** MAX_LABELLING_FUNCTIONS possible vote masks.
    vote_counts = vote_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("toxic", "ascending")]
    )
    columns = (vote_counts[name].to_numpy() for name in ("ballot", "count", "toxic"))
    return fit_label_model(*columns, [lf.says_toxic for lf in lfs])
