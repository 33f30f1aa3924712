"""Datasets partitioned by school year to enable partition pruning."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    sha2,
    translate,
    url_encode,
    when,
)

from scorelake.operators.frames import any_of, create_single_row_df
from scorelake.storage import files

YEAR_LABEL = "school_year_label"

_NULL_YEAR_LABEL = "none"
_MAX_LABEL_LENGTH = 100

_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16
# Each open file buffers a row group, so divide Parquet's default row group size among the writers.
_ROW_GROUP_BYTES = (128 << 20) // _MAX_CONCURRENT_WRITERS


def year_label(school_year: Column) -> Column:
    """Return a distinct partition label for each year, such as ``y2024~2F25`` for 2024/25.

    Spark writes nulls and empty strings to the same partition and reads both back as null, so the
    year remains a data column and this label is used as the partition column.
    """
    encoded = translate(url_encode(school_year), "%*", "~!")
    return (
        when(school_year.isNull(), _NULL_YEAR_LABEL)
        .when(
            length(encoded) > _MAX_LABEL_LENGTH,
            concat(lit("h"), sha2(school_year, 256)),
        )
        .otherwise(concat(lit("y"), encoded))
    )


def get_year_label(spark: SparkSession, school_year: str | None) -> str:
    """Evaluate `year_label` for a single year."""
    return (
        create_single_row_df(spark, label=year_label(lit(school_year).cast("string")))
        .first()
        .label
    )


def write_partitioned_by_year(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back, including the partition column.

    Rows are not repartitioned by year, so a large year stays spread across tasks. Concurrent
    writers also avoid a sort by year, which would buffer all of a task's rows.
    """
    spark = df.sparkSession
    labelled_df = df.withColumn(YEAR_LABEL, year_label(col("school_year")))
    writer = files.get_compressed_writer(labelled_df).option(
        "partitionOverwriteMode", "static"
    )
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    with _enable_concurrent_writers(spark):
        writer.parquet(path, mode="overwrite", partitionBy=YEAR_LABEL)
    if not files.glob_paths(spark, f"{path}/{YEAR_LABEL}=*"):
        # Empty input produces no data files. Write an empty one so readers can infer the schema.
        df.limit(0).write.parquet(f"{path}/{YEAR_LABEL}={_NULL_YEAR_LABEL}")
    return spark.read.schema(labelled_df.schema).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already sets a limit.

    A task that reaches the limit sorts its remaining rows, so any number of partitions is safe.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_CONCURRENT_WRITERS_SETTING)


def filter_by_years(df: DataFrame, *school_years: str | None) -> DataFrame:
    """Filter to the given years, if any, and drop the partition column.

    If the dataset is partitioned by year, only the matching partitions are read.
    """
    if school_years and YEAR_LABEL in df.columns:
        labels = [get_year_label(df.sparkSession, year) for year in school_years]
        df = df.filter(col(YEAR_LABEL).isin(labels))
    elif school_years:
        df = df.filter(
            any_of(col("school_year").eqNullSafe(year) for year in school_years)
        )
    return df.drop(YEAR_LABEL)
