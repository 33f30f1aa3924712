"""Consolidate sheets with differing headers and column orders into one typed table per entity."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    format_string,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from scorelake.cleaning import CleaningResult, column_names
from scorelake.model import ENTITIES, Entity
from scorelake.operators.cleanse import SHEET_POSITION, deduplicate_rows
from scorelake.operators.joins import lookup
from scorelake.session import run_concurrently
from scorelake.sheets.routing import (
    SHEET_KEY,
    SKIPPED,
    USED,
    describe_sheets,
    id_header,
    is_data_row,
    is_missing_id,
    place_of,
)
from scorelake.sheets.types import convert, narrowest_type
from scorelake.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Layout:
    """The column layout of an entity's silver table: declared columns, then undeclared ones."""

    entity: Entity
    extra: dict[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> list[str]:
        return [*self.entity.columns, *self.extra]

    @property
    def is_own_row(self) -> Column:
        return col("entity") == self.entity.name

    def text(self, header: str) -> Column:
        """Return the aligned column that holds this entity's raw string values for ``header``."""
        return col(f"text_{self.headers.index(header)}")


def clean_sheets(
    sheet_rows: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> dict[str, CleaningResult]:
    """Convert bronze sheet rows into clean, typed tables, keyed by entity name.

    Rows with a missing id are rejected, even on superseded sheets. The remaining rows of each
    workbook's last sheet per entity are deduplicated on their raw string values. Every undeclared
    header becomes a column, named by `column_names`, of the narrowest type that fits all its values.
    Values that cannot be cast to their declared type become null and are counted in a warning.

    Headers are resolved once per sheet, not per row. The rows of all entities are then read,
    aligned and deduplicated in one pass, and materialized partitioned by entity.
    """
    sheets = materialize(describe_sheets(sheet_rows))
    selected_sheets = sheets.filter(
        col("entity").isin([entity.name for entity in entities])
    )
    layouts, _ = run_concurrently(
        sheet_rows.sparkSession,
        lambda: _resolve_layouts(selected_sheets, entities),
        lambda: _log_sheet_warnings(sheets),
    )
    aligned_rows = materialize(
        deduplicate_rows(
            _align_to_layouts(sheet_rows, selected_sheets, layouts), SHEET_POSITION
        ),
        "entity",
    )
    inferred_types = _infer_types(aligned_rows, layouts)

    def build_cleaning_result(layout: _Layout) -> CleaningResult:
        def cast_column(header: str) -> Column:
            inferred_type = inferred_types.get((layout.entity.name, header), "string")
            value = convert(
                layout.text(header), layout.entity.columns.get(header, inferred_type)
            )
            return value.alias(layout.extra.get(header, header))

        columns = [*SHEET_POSITION, *map(cast_column, layout.headers)]
        entity_rows = aligned_rows.filter(layout.is_own_row)
        is_valid = col("rejected_at").isNull()
        return CleaningResult(
            kept=entity_rows.filter(is_valid).select(*columns),
            rejected=entity_rows.filter(~is_valid).select(*columns),
        )

    return {layout.entity.name: build_cleaning_result(layout) for layout in layouts}


def _resolve_layouts(sheets: DataFrame, entities: Sequence[Entity]) -> list[_Layout]:
    # Safe to collect: this is schema metadata, with one row per silver column.
    entity_headers = sheets.select("entity", explode("names")).distinct().collect()
    return [
        _Layout(
            entity,
            column_names(
                entity,
                (
                    header
                    for entity_name, header in entity_headers
                    if entity_name == entity.name
                ),
            ),
        )
        for entity in entities
    ]


def _align_to_layouts(
    sheet_rows: DataFrame, sheets: DataFrame, layouts: Sequence[_Layout]
) -> DataFrame:
    """Return valid and rejected rows, with their cells reordered to match their entity's layout."""
    headers = coalesce(
        *(when(layout.is_own_row, lit(layout.headers)) for layout in layouts)
    )
    header_positions = sheets.withColumn("places", transform(headers, place_of))
    max_columns = max(len(layout.headers) for layout in layouts)
    text_columns = [
        get("cells", get("places", i)).alias(f"text_{i}") for i in range(max_columns)
    ]

    # Tag each rejected row with its source position so that deduplication never drops it.
    rejected_at = when(is_missing_id(), concat_ws("/", *SHEET_POSITION)).alias(
        "rejected_at"
    )
    data_rows = sheet_rows.filter(is_data_row()).select(*SHEET_POSITION, "cells")
    return (
        lookup(data_rows, header_positions, SHEET_KEY, "inner")
        .filter(is_missing_id() | (col("status") == USED))
        .select(*SHEET_POSITION, "entity", rejected_at, *text_columns)
    )


def _infer_types(
    aligned_rows: DataFrame, layouts: Sequence[_Layout]
) -> dict[tuple[str, str], str]:
    """Infer the narrowest type per entity and header, and warn about failed casts to declared types.

    Cells are unpivoted and grouped by header, so the aggregation is the same for any column count.
    """

    def build_cell_array(layout: _Layout) -> Column:
        def build_cell_struct(header: str, data_type: str) -> Column:
            text = layout.text(header)
            cast_failed = convert(text, data_type).isNull().alias("misfit")
            return struct(lit(header).alias("header"), text.alias("text"), cast_failed)

        column_types = {
            name: data_type
            for name, data_type in layout.entity.columns.items()
            if data_type != "string"
        }
        column_types |= dict.fromkeys(layout.extra, "string")
        return when(
            layout.is_own_row,
            array(*map(build_cell_struct, column_types, column_types.values())),
        )

    text = col("text")
    column_stats = (
        aligned_rows.select("entity", inline(coalesce(*map(build_cell_array, layouts))))
        .filter(text.isNotNull())
        .groupBy("entity", "header")
        .agg(narrowest_type(col("header"), text), count_if("misfit"))
        .collect()
    )
    for entity, header, _, cast_failures in column_stats:
        if cast_failures:
            log.warning(
                "%d cells of %s.%s miss its type and become null",
                cast_failures,
                entity,
                header,
            )
    return {
        (entity, header): data_type for entity, header, data_type, _ in column_stats
    }


def _log_sheet_warnings(sheets: DataFrame) -> None:
    """Log one warning per type of sheet issue, with a count and an example."""
    is_routed = col("status") != SKIPPED
    has_id = array_contains("names", id_header())
    has_duplicate_headers = size(array_distinct("names")) < size("names")
    checks = {
        "are skipped, because their name is unknown": ~is_routed,
        "lack their id column, so no row of theirs is rejected": ~has_id,
        "have colliding headers, of which the leftmost counts": is_routed
        & has_duplicate_headers,
    }
    sheet_label = format_string("'%s' of workbook %d", "sheet_name", "workbook_id")
    check_results = sheets.agg(
        *(
            struct(count_if(condition), F.min(when(condition, sheet_label)))
            for condition in checks.values()
        )
    ).first()
    for message, (count, example) in zip(checks, check_results, strict=True):
        if count:
            log.warning("%d sheets %s; one is %s", count, message, example)
