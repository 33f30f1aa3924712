"""Row-level lineage: trace each source sheet row to its gold rows, or to why it was dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from scorelake.functions.names import apply_mapping
from scorelake.model import TEST_DETAILS, TESTS
from scorelake.operators.cleanse import SHEET_POSITION
from scorelake.operators.frames import union_all
from scorelake.operators.joins import lookup
from scorelake.sheets.contents import MARKER, row_contents
from scorelake.sheets.routing import USED
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import materialize, scratch_scope
from scorelake.warehouse import star
from scorelake.warehouse.published import STAR_DIMENSIONS, read_gold

ROW_LINEAGE = "row_lineage"

_GOLD_TABLES = {
    **{dimension.entity.name: dimension.table for dimension in STAR_DIMENSIONS},
    TESTS.name: star.FACT_TESTS,
    TEST_DETAILS.name: star.FACT_TESTS,
}


def build_row_lineage(lake: Lake, sheet_rows: DataFrame, run_id: str) -> DataFrame:
    """Write and return the lineage of each source data row for the current gold tables.

    ``fate`` is skipped, rejected, superseded, repeat or kept. For the last two, the output includes
    the retained silver row, the number of ``gold_rows`` built from it, and their minimum key.
    """
    with scratch_scope(lake.spark):
        data_df = materialize(
            row_contents(sheet_rows).filter(col("fate") != MARKER).drop("texts")
        )
        accepted_df = data_df.filter(col("fate") == USED)
        kept_position = col("kept")
        first_positions = accepted_df.groupBy("digest").agg(
            F.min("position").alias("kept")
        )
        accepted_lineage_df = lookup(
            accepted_df,
            lookup(first_positions, _get_gold_source_rows(lake), ["kept"]),
            ["digest"],
        ).select(
            "position.*",
            "entity",
            when(col("position") == kept_position, "kept")
            .otherwise("repeat")
            .alias("fate"),
            kept_position.workbook_id.alias("kept_workbook_id"),
            kept_position.row_no.alias("kept_row_no"),
            apply_mapping(col("entity"), _GOLD_TABLES).alias("gold_table"),
            zeroifnull("gold_rows").alias("gold_rows"),
            "first_gold_key",
        )
        dropped_df = data_df.filter(col("fate") != USED).select(
            "position.*", "entity", "fate"
        )
        lineage_df = accepted_lineage_df.unionByName(
            dropped_df, allowMissingColumns=True
        )
        return lake.run_results(ROW_LINEAGE).replace(run_id, lineage_df)


def _get_gold_source_rows(lake: Lake) -> DataFrame:
    """Return the position, gold row count and minimum gold key of each silver row used in gold."""

    def read_key_mapping(table: str, key: str, position: Column) -> DataFrame:
        return read_gold(lake, table).select(
            position.alias("kept"), col(key).alias("key")
        )

    sheet_position = struct(*SHEET_POSITION)
    dimensions = [
        read_key_mapping(dimension.table, dimension.key, sheet_position)
        for dimension in STAR_DIMENSIONS
    ]
    source_positions = sheet_position, col(star.DETAIL_POSITION)
    facts = [
        read_key_mapping(star.FACT_TESTS, "fact_test_key", position)
        for position in source_positions
    ]
    return (
        union_all([*dimensions, *facts])
        .groupBy("kept")
        .agg(count("*").alias("gold_rows"), F.min("key").alias("first_gold_key"))
    )
