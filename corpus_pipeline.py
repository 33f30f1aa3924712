"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
regardless of name. Null text is treated as empty, and empty input produces empty output.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from scorelake.llm import packing, tables
from scorelake.llm.columns import sanitize_text
from scorelake.llm.contamination.scan import find_contamination
from scorelake.llm.near_duplicates.classes import drop_duplicates
from scorelake.llm.pii.scan import find_pii
from scorelake.llm.queries import TOKENIZER_FILE, is_held_out
from scorelake.llm.tokenizer import Tokenizer
from scorelake.llm.toxicity import model as toxicity
from scorelake.session import build_session
from scorelake.storage import files
from scorelake.storage.scratch import step_store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the documents and drop those it flags. Empty texts are kept."""
    model = toxicity.train(
        docs, tables.read_labels(spark, sf_dir).filter(~is_held_out())
    )
    return _with_preserved_columns(
        docs, lambda df: toxicity.score(df, model).filter("predicted = 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Empty texts form one cluster."""
    return _with_preserved_columns(docs, drop_duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty texts are kept."""
    benchmark_df = tables.read_benchmark(spark, sf_dir)
    return _with_preserved_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the masked texts.

    No rows are dropped, and null text remains null.
    """

    def mask(df: DataFrame) -> DataFrame:
        masked_df = find_pii(df).withColumn("text", col("masked_text"))
        if "n_chars" not in df.columns:
            return masked_df
        n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
        return masked_df.withColumn("n_chars", n_chars)

    return _with_preserved_columns(docs, mask)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count each document's tokens and pack them into sequences; see `packing.pack_documents`."""
    token_count = Tokenizer.named(TOKENIZER_FILE).count(sanitize_text())
    return packing.pack_documents(docs.select("doc_id", token_count.alias("n_tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is written to Parquet and read back. With ``output_dir``, outputs are
    persisted in new subdirectories named after the stages, with the training texts in
    ``personal_data``. Otherwise they go to shared scratch storage for the application's lifetime.

    With ``resume``, a run on the same documents continues after the stages already completed in
    ``output_dir``. Any other existing stage directory raises up front; none is overwritten.
    """
    docs = tables.read_documents(spark, sf_dir)
    if output_dir is None:
        if resume:
            raise ValueError("Only a run with an output folder can be resumed")
        checkpoint = step_store(spark)
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return docs

    pending = list(STAGES)
    while (
        resume
        and pending
        and files.is_write_complete(spark, f"{output_dir}/{pending[0][0]}")
    ):
        name, _ = pending.pop(0)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    if conflicts := [
        name for name, _ in pending if files.exists(spark, f"{output_dir}/{name}")
    ]:
        raise FileExistsError(
            f"{output_dir} already has folders for {', '.join(conflicts)}"
        )
    for name, stage in pending:
        docs = _write_output(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def _write_output(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write to a staging directory, then move into place, so a failed write can't block a rerun."""
    spark = df.sparkSession
    staging_dir = f"{output_dir}/_attempt-{uuid.uuid4().hex}"
    file_system, staging_path = files.get_fs_and_path(spark, staging_dir)
    try:
        df.write.parquet(f"{staging_dir}/{name}")
        files.move_into(spark, f"{staging_dir}/{name}", output_dir)
    finally:
        file_system.delete(staging_path, True)
    return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")


def _with_preserved_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with extra columns temporarily renamed so it cannot overwrite them."""
    core_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_columns else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Take raw documents to packed sequences."
    )
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's result"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.source, args.output, args.resume)


if __name__ == "__main__":
    main()
