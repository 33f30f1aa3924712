"""Clean typed entity tables: reject rows with a missing id, then deduplicate."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from scorelake.functions.names import standardize_header
from scorelake.model import ENTITIES, HEADER_ALIASES, TESTS, Entity
from scorelake.operators.cleanse import (
    LINEAGE_COLUMNS,
    TABLE_LINEAGE,
    deduplicate_rows,
    rename_columns,
    split_valid_rows,
)
from scorelake.operators.frames import union_all
from scorelake.sources.tables import read_raw
from scorelake.storage.years import YEAR_LABEL
from scorelake.warehouse.star import DETAIL_POSITION, SURROGATE_KEYS

RAW_SUFFIX = "_sent"

# Names of columns generated by the pipeline stages.
_RESERVED_NAMES = (
    *LINEAGE_COLUMNS,
    *SURROGATE_KEYS,
    DETAIL_POSITION,
    YEAR_LABEL,
    "source_entity",
    "run_id",
    "broken_rules",
)


@dataclass(frozen=True)
class CleaningResult:
    """An entity's cleaned silver rows and its rejected rows."""

    kept: DataFrame
    rejected: DataFrame


def column_names(entity: Entity, headers: Iterable[str]) -> dict[str, str]:
    """Map each standardized header that is not in the entity's schema to a silver column name.

    The header is used as is, with `RAW_SUFFIX` appended if it is empty, starts with an underscore
    like an internal column, or collides case-insensitively with a reserved or existing name.
    """
    used_names = {name.upper() for name in (*entity.columns, *_RESERVED_NAMES)}
    column_mapping = {}
    for header in sorted(set(headers) - set(entity.columns)):
        name = header + RAW_SUFFIX if header[:1] in ("", "_") else header
        while name.upper() in used_names:
            name += RAW_SUFFIX
        used_names.add(name.upper())
        column_mapping[header] = name
    return column_mapping


def clean_table(
    df: DataFrame, entity: Entity, lineage: Sequence[str] = TABLE_LINEAGE
) -> CleaningResult:
    """Clean a typed entity table, standardizing its headers and preserving extra columns.

    Deduplication ignores only the columns whose names exactly match those in ``lineage``.
    """
    headers = {
        name: standardize_header(name, HEADER_ALIASES)
        for name in set(df.columns) - {*lineage}
    }
    extra_columns = column_names(entity, headers.values())
    column_mapping = {
        name: extra_columns.get(header, header) for name, header in headers.items()
    }
    df = rename_columns(df, lambda name: column_mapping.get(name, name))
    valid_df, rejected_df = split_valid_rows(
        df, [entity.id_column] if entity.id_column else []
    )
    return CleaningResult(
        kept=deduplicate_rows(valid_df, lineage, sift=entity is TESTS),
        rejected=rejected_df,
    )


def clean_tables(tables: Mapping[str, DataFrame]) -> dict[str, CleaningResult]:
    """Clean the typed tables of some or all entities, keyed by entity name."""
    entities_by_name = {entity.name: entity for entity in ENTITIES}
    return {
        name: clean_table(df, entities_by_name[name]) for name, df in tables.items()
    }


def read_clean(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a source table and return its silver rows without persisting them."""
    return clean_table(read_raw(spark, data_dir, entity), entity).kept


def reconcile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return input, valid, invalid, duplicate and output row counts per entity."""
    counts_df = union_all(
        df.agg(lit(entity).alias("entity"), count("*").alias(metric))
        for entity, result in clean_tables(tables).items()
        for metric, df in (
            ("record_count", tables[entity]),
            ("invalid_count", result.rejected),
            ("row_count", result.kept),
        )
    )
    valid_count = F.sum("record_count") - F.sum("invalid_count")
    return counts_df.groupBy("entity").agg(
        F.sum("record_count").alias("record_count"),
        valid_count.alias("valid_count"),
        F.sum("invalid_count").alias("invalid_count"),
        (valid_count - F.sum("row_count")).alias("duplicate_count"),
        F.sum("row_count").alias("row_count"),
    )
