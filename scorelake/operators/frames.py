"""General-purpose DataFrame helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType

from scorelake.functions.names import column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return reduce(
        operator.and_, (column(name).isNotNull() for name in names), lit(True)
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Return a single row of literals, built in the JVM to avoid starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(lit(v).alias(name) for name, v in values.items())
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    nulls = {field.name: lit(None).cast(field.dataType) for field in schema}
    return create_single_row_df(spark, **nulls).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Missing columns are filled with null. Columns with conflicting types are cast to string.
    """
    dfs = list(dfs)
    types_by_column: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_column.setdefault(name, set()).add(data_type)

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            n: column(n).cast("string")
            for n in df.columns
            if len(types_by_column[n]) > 1
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, dfs),
    )


def count_total_rows(dfs: Iterable[DataFrame]) -> int:
    """Return the total row count of several DataFrames, computed in one job."""
    return reduce(DataFrame.union, (df.select(lit(1)) for df in dfs)).count()


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Predicate pushdown inlines a column's expression into every filter on it. Spark cannot do that
    through a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(column(name))))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of CPU-heavy work, but only if it would leave cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
