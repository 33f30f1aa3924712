"""Row-level cleaning: column names, missing values, required columns and deduplication."""

import logging
from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnan, lit, min_by, struct, when, xxhash64

from scorelake.functions.names import column
from scorelake.operators.frames import all_not_null, union_all
from scorelake.operators.sieve import DuplicateKeyBloomFilter

log = logging.getLogger(__name__)

# Lineage columns record a row's source position and arrival time. They are not part of its data.
TABLE_POSITION = ("row_id",)
TABLE_LINEAGE = (*TABLE_POSITION, "received_at")
SHEET_POSITION = ("workbook_id", "sheet_index", "row_no")
LINEAGE_COLUMNS = (*TABLE_LINEAGE, *SHEET_POSITION)


class OnMissing(StrEnum):
    """What to do when an expected column is missing."""

    FAIL = "fail"
    WARN = "warn"
    SKIP = "skip"


def data_columns(df: DataFrame) -> list[str]:
    """Return the non-lineage columns of cleaned data, where no data column has a lineage name."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def position_columns(df: DataFrame) -> list[str]:
    """Return the columns that define the source row order, falling back to the data columns."""
    for position_cols in (TABLE_POSITION, SHEET_POSITION):
        if set(position_cols) <= set(df.columns):
            return list(position_cols)
    return data_columns(df)


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename every column, raising if two of them would get the same name."""
    source_names: dict[str, list[str]] = {}
    for name in df.columns:
        source_names.setdefault(rename(name), []).append(name)
    collisions = {
        name: headers for name, headers in source_names.items() if len(headers) > 1
    }
    if collisions:
        raise ValueError(f"Headers collide once cleaned: {collisions}")
    return df.toDF(*source_names)


def has_columns(
    df: DataFrame,
    required: Sequence[str],
    on_missing: OnMissing,
    dataset: str = "The table",
) -> bool:
    """Return whether all required columns exist, raising or warning according to ``on_missing``."""
    missing = [name for name in required if name not in df.columns]
    if missing and on_missing is OnMissing.FAIL:
        raise ValueError(f"{dataset} lacks {missing}. Available columns: {df.columns}")
    if missing and on_missing is OnMissing.WARN:
        log.warning("%s lacks %s", dataset, missing)
    return not missing


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return df.withColumns(
        {
            name: when(~isnan(column(name)), column(name))
            for name, data_type in df.dtypes
            if data_type in ("float", "double")
        }
    )


def split_valid_rows(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. A valid row has a value in every required column.

    If a required column is missing from the schema, log a warning and treat every row as valid.
    """
    df = nan_to_null(df)
    is_valid = (
        all_not_null(*required)
        if has_columns(df, required, OnMissing.WARN)
        else lit(True)
    )
    return df.filter(is_valid), df.filter(~is_valid)


def deduplicate_rows(
    df: DataFrame,
    lineage_cols: Sequence[str] = TABLE_LINEAGE,
    *,
    count_as: str | None = None,
    sift: bool = False,
) -> DataFrame:
    """Deduplicate on all columns except ``lineage_cols``, using null-safe equality.

    Keeps the row that sorts first by the lineage columns present. ``count_as`` names a new column
    for the number of occurrences.

    This uses an aggregation rather than a window, so duplicates are combined before the shuffle
    and even a heavily duplicated row causes no skew.

    With ``sift``, a Bloom filter lets rows known to be unique bypass the aggregation, so they are
    never shuffled or held in memory. This takes three scans, which pays off for a large
    materialized table.
    """
    lineage_cols = [name for name in lineage_cols if name in df.columns]
    if sift:
        bloom_filter = DuplicateKeyBloomFilter(
            [name for name in df.columns if name not in lineage_cols], df
        )
        unique_df = bloom_filter.single(df)
        if count_as:
            unique_df = unique_df.withColumn(count_as, lit(1).cast("bigint"))
        return unique_df.union(
            deduplicate_rows(bloom_filter.others(df), lineage_cols, count_as=count_as)
        )

    group_keys = [column(name) for name in df.columns if name not in lineage_cols]
    if lineage_cols[:1] == list(TABLE_POSITION):
        sort_key = column(*TABLE_POSITION)
    else:
        sort_key = struct(*map(column, lineage_cols))
        # A struct forces a sort-based aggregation. A leading hash short-circuits most comparisons.
        group_keys.insert(0, xxhash64(*group_keys))
    deduplicated_df = df.groupBy(*group_keys).agg(
        *(min_by(column(name), sort_key).alias(name) for name in lineage_cols),
        count("*").alias(count_as or "_copies"),
    )
    return deduplicated_df.select(
        *map(column, df.columns), *([count_as] if count_as else [])
    )


def union_rejected_rows(rejected_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected rows of several entities, tagging each with its ``source_entity``."""
    return union_all(
        df.select(lit(entity).alias("source_entity"), "*")
        for entity, df in rejected_by_entity.items()
    )
