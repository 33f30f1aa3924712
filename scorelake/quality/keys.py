"""Checks for key constraints, which Parquet tables do not enforce.

Each check pre-aggregates by key, so even a heavily skewed key shuffles as one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from scorelake.functions.names import column
from scorelake.operators.frames import union_all
from scorelake.operators.joins import lookup


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key, with its row count as ``group_size``."""
    key_counts = df.groupBy(*map(column, keys)).agg(count("*").alias("group_size"))
    return key_counts.filter(col("group_size") > 1)


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row that has a duplicate key, with its ``group_size``."""
    return lookup(df, find_duplicate_keys(df, keys), keys, "inner", match_nulls=True)


def compute_join_fanout(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return each duplicate join key in ``table``, with the number of rows a join would add."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return (
        lookup(find_duplicate_keys(table, [key]), key_counts, [key])
        .fillna({"row_count": 0})
        .withColumn("added_rows", col("row_count") * (col("group_size") - 1))
    )


def find_primary_key_violations(
    tables: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Return the null and repeated keys of tables, given by name with their key column."""
    keys_df = union_all(
        df.select(lit(name).alias("table_name"), column(key).alias("surrogate_key"))
        for name, (df, key) in tables.items()
    )
    violation = when(col("surrogate_key").isNull(), "null").when(
        count("*") > 1, "duplicate"
    )
    return (
        keys_df.groupBy("table_name", "surrogate_key")
        .agg(violation.alias("violation"), count("*").alias("row_count"))
        .filter(col("violation").isNotNull())
    )


def find_foreign_key_violations(
    df: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, str]],
    row_id_column: str = "row_id",
) -> DataFrame:
    """Return the non-null foreign keys in ``df`` that are missing from their dimension.

    ``dimensions`` maps each dimension name to (DataFrame, join key). All dimensions are checked in
    a single pass over ``df``.
    """

    def build_key_struct(name: str, key: str) -> Column:
        return struct(lit(name).alias("dimension"), column(key).alias("missing_id"))

    referenced_keys = (
        df.select(
            row_id_column,
            inline(
                array(*(build_key_struct(n, k) for n, (_, k) in dimensions.items()))
            ),
        )
        .filter(col("missing_id").isNotNull())
        .groupBy("dimension", "missing_id")
        .agg(
            count("*").alias("result_count"), F.min(row_id_column).alias("first_row_id")
        )
    )
    dimension_keys = union_all(
        table.select(inline(array(build_key_struct(name, key))))
        for name, (table, key) in dimensions.items()
    )
    return referenced_keys.join(
        dimension_keys.distinct(), ["dimension", "missing_id"], "anti"
    )
