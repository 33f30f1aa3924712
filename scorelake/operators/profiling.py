"""Exact statistics for every column of a table, computed with one scan and one large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from scorelake.functions.digests import as_text
from scorelake.functions.names import column
from scorelake.operators.cleanse import nan_to_null
from scorelake.operators.frames import create_single_row_df

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _compute_value_frequencies(df: DataFrame, pack_integers: bool = False) -> DataFrame:
    """Return each column's values as strings with their frequencies, always including null.

    With ``pack_integers``, each row covers a range of 64 integers and ``seen`` is a bitmap of those
    that occur. This avoids one output row per input row for surrogate key columns.
    """

    def build_entry(name: str, data_type: str) -> Column:
        value = as_text(name, data_type)
        bit = lit(1).cast("bigint")
        if pack_integers and data_type in _INTEGER_TYPES:
            int_value = column(name).cast("bigint")
            value = shiftright(int_value, 6).cast("string")
            bit = call_function("shiftleft", bit, int_value.bitwiseAND(63).cast("int"))
        return struct(
            lit(name).alias("column_name"), value.alias("value"), bit.alias("bit")
        )

    frequencies_df = (
        nan_to_null(df)
        .select(inline(array(*(build_entry(*field) for field in df.dtypes))))
        .groupBy("column_name", "value")
        .agg(count("*").alias("frequency"), bit_or("bit").alias("seen"))
    )
    null_entries_df = create_single_row_df(df.sparkSession, frequency=0).withColumn(
        "column_name", explode(lit(df.columns))
    )
    return frequencies_df.unionByName(null_entries_df, allowMissingColumns=True)


def _build_count_aggregates() -> list[Column]:
    distinct_per_row = when(col("value").isNotNull(), bit_count("seen"))
    return [
        F.sum("frequency").alias("row_count"),
        F.sum(when(col("value").isNull(), col("frequency"))).alias("null_count"),
        zeroifnull(F.sum(distinct_per_row)).alias("distinct_count"),
    ]


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and distinct count."""
    return (
        _compute_value_frequencies(df, pack_integers=True)
        .groupBy("column_name")
        .agg(*_build_count_aggregates())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `compute_column_counts` plus padded count, max length and mode for string columns."""
    value = col("value")
    frequency = col("frequency")
    is_string = col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "string"]
    )
    is_padded = value.startswith(" ") | value.endswith(" ")
    most_frequent = F.min(when(value.isNotNull(), struct(-frequency, value, frequency)))
    string_stats = {
        "padded_count": F.sum(when(is_padded, frequency).otherwise(0)),
        "max_length": F.max(length(value)),
        "top_value": most_frequent["value"],
        "top_count": most_frequent["frequency"],
    }
    return (
        _compute_value_frequencies(df)
        .groupBy("column_name")
        .agg(
            *_build_count_aggregates(),
            *(when(is_string, stat).alias(name) for name, stat in string_stats.items())
        )
    )
