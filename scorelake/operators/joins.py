"""Equi-joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from scorelake.functions.names import column
from scorelake.operators.frames import all_not_null

LEFT_SUFFIX = "_x"
RIGHT_SUFFIX = "_y"

_BYTES_PER_KEY = 40


def estimate_broadcast_size(table: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the broadcast size in bytes of a table with one numeric value per key."""
    key_lengths = (octet_length(column(key).cast("string")) for key in keys)
    return table.agg(F.sum(sum(key_lengths, lit(_BYTES_PER_KEY)))).first()[0] or 0


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on key columns of the same name.

    No broadcast is forced: Spark broadcasts a side if it is small enough and shuffles both
    otherwise. Adaptive query execution then splits skewed partitions, but only if each side comes
    directly from a shuffle used by the join alone. That fails in the common case where ``table``
    was just grouped by the same keys. A null-safe join is hash-partitioned differently from a
    grouping, so it always gets its own shuffles and its skewed partitions can always be split.
    """
    if not match_nulls:
        table = table.filter(all_not_null(*keys))
    used_names = {name.lower() for name in (*rows.columns, *table.columns)}
    candidate_names = (f"_lookup_key_{index}" for index in count())
    aliases = dict(
        zip(keys, (name for name in candidate_names if name not in used_names))
    )
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_with_suffixes(
    rows: DataFrame, table: DataFrame, join_key: str, *, match_nulls: bool = False
) -> DataFrame:
    """Left-join all columns of ``table``; a row with several matches appears once per match.

    Non-key columns present on both sides are kept as ``<name>_x`` and ``<name>_y``. The suffix is
    repeated until the name is unique.
    """
    used_names = {*rows.columns, *table.columns}
    overlapping_cols = [
        name for name in rows.columns if name != join_key and name in table.columns
    ]

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        renames = {}
        for name in overlapping_cols:
            renames[name] = name + suffix
            while renames[name] in used_names:
                renames[name] += suffix
            used_names.add(renames[name])
        return df.withColumnsRenamed(renames)

    left_df = add_suffix(rows, LEFT_SUFFIX)
    right_df = add_suffix(table, RIGHT_SUFFIX)
    return lookup(left_df, right_df, [join_key], match_nulls=match_nulls)
