"""Group documents into duplicate classes: connected components of exact and near duplicates.

Each distinct text is sketched, and texts whose signatures agree in a band share an LSH bucket.
Every edge is verified on the texts' shingles, so there are no false positives, and no connection
between texts that share a bucket is missed. Only texts that share a bucket are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from scorelake.llm.columns import sha256_digest, temp_column_name, sanitize_text
from scorelake.llm.frames import split_by_bloom_filter, sparse_left_join
from scorelake.llm.near_duplicates import candidates
from scorelake.llm.near_duplicates.shingles import EPSILON, Similarity
from scorelake.operators.components import connected_components
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import top_n_per_group
from scorelake.storage.files import write_parquet
from scorelake.storage.scratch import materialize, scratch_scope, create_scratch_dir

DEFAULT_SIMILARITY = Similarity()


def label_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Add ``class_id`` (the duplicate class's lowest ``doc_id``) and ``class_size`` (row count).

    Texts without words only match identical texts, and null text is treated as empty. Rows are
    grouped by text alone, so IDs may be duplicated or null; ``class_id`` is null if all IDs in the
    class are null. Long texts are compared in full, and empty input gives empty output. Other
    columns pass through unless a result column overwrites them.
    """
    key = temp_column_name(docs, "digest")
    class_col = temp_column_name(docs, "class")
    classes = _duplicate_classes(docs, similarity).toDF(key, class_col)
    labeled = sparse_left_join(
        docs.withColumn(key, sha256_digest(sanitize_text())), classes, key
    )
    result_columns = {
        "class_id": coalesce(col(class_col).first_id, "doc_id"),
        "class_size": coalesce(col(class_col).copies, lit(1)),
    }
    return labeled.withColumns(result_columns).drop(key, class_col)


def drop_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per duplicate class: the one with the lowest ``doc_id``, nulls last.

    Ties are broken by the lowest text digest. Edge cases are grouped as in `label_duplicates`, and
    all columns pass through.
    """
    key, class_col, rank_col = (
        temp_column_name(docs, label) for label in ("digest", "class", "place")
    )
    classes = _duplicate_classes(docs, similarity).toDF(key, class_col)
    candidate_docs, unique_docs = split_by_bloom_filter(
        docs.withColumn(key, sha256_digest(sanitize_text())), classes, key
    )
    joined = lookup(candidate_docs, classes, [key])
    in_class = col(class_col).isNotNull()
    # Only rows with the lowest ID in their class are shuffled again to break ties.
    min_id_docs = joined.filter(
        in_class & col("doc_id").eqNullSafe(col(class_col).first_id)
    )
    deduplicated = top_n_per_group(
        min_id_docs, [class_col], [col(key)], 1, rank_col
    ).drop(rank_col)
    return (
        deduplicated.union(joined.filter(~in_class))
        .drop(class_col)
        .union(unique_docs)
        .drop(key)
    )


def _duplicate_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the digest and class summary of each text whose class has more than one row."""
    output_dir = create_scratch_dir(docs.sparkSession, "classes")
    with scratch_scope(docs.sparkSession):
        return write_parquet(_find_classes(docs, similarity), output_dir)


def _find_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(
        "doc_id",
        sha256_digest(sanitize_text()).alias("digest"),
        sanitize_text().alias("text"),
    )
    sketches = materialize(
        texts.withColumn("buckets", similarity.buckets(col("text")))
        .groupBy("digest", "buckets")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(candidates.bucket_members(sketches))

    candidate_keys = materialize(
        lookup(sketches.select("digest", "node"), members, ["node"], "semi")
    )
    prefiltered, _ = split_by_bloom_filter(
        texts.drop("doc_id"), candidate_keys, "digest"
    )
    candidate_texts = materialize(
        prefiltered.dropDuplicates(["digest"])
        .join(candidate_keys, "digest")
        .drop("digest")
    )

    roots = _similarity_components(
        candidates.leader_pairs(members), candidate_texts, similarity
    )
    unresolved = materialize(
        candidate_texts.join(candidates.find_unresolved_nodes(members, roots), "node")
    )
    pairs = candidates.remaining_pairs(unresolved, similarity)
    roots = _similarity_components(pairs, unresolved, similarity, known=roots)

    nodes = candidates.with_roots(sketches.drop("buckets"), roots)
    summary = struct(
        "root", F.min("first_id").alias("first_id"), F.sum("copies").alias("copies")
    )
    classes = (
        nodes.groupBy("root").agg(summary.alias("class")).filter("class.copies > 1")
    )
    return lookup(nodes, classes, ["root"], "inner").select("digest", "class")


def _similarity_components(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the component roots of the graph formed by similar pairs and any ``known`` edges."""
    texts = texts.select("node", "text")
    text_pairs = lookup(pairs, texts, ["node"], "inner")
    text_pairs = lookup(
        text_pairs, texts.toDF("other", "other_text"), ["other"], "inner"
    )
    score = similarity.between(col("text"), col("other_text"))
    edges = text_pairs.filter(score >= similarity.threshold - EPSILON).select(
        "node", "other"
    )
    return connected_components(edges if known is None else edges.union(known))
