"""Route delivered sheets to entities and validate their headers.

Routing and validation use the bronze table's marker rows, one per sheet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from scorelake.functions.names import normalize_name, standardize_name, apply_mapping
from scorelake.model import ENTITIES, HEADER_ALIASES, LEVEL_ID
from scorelake.operators.cleanse import OnMissing

SHEET_KEY = ["workbook_id", "sheet_index"]

USED = "used"
SUPERSEDED = "superseded"
SKIPPED = "skipped"

# Columns expected by downstream stages, and the policy that applies when each is missing.
EXPECTED_COLUMNS = (
    ("grading_groups", LEVEL_ID, OnMissing.FAIL),
    ("tests", LEVEL_ID, OnMissing.FAIL),
    ("test_details", "assessment_type", OnMissing.FAIL),
    ("tests", "assessment_type", OnMissing.FAIL),
    ("students", "student_id", OnMissing.WARN),
    ("teachers", "teacher_id", OnMissing.WARN),
    ("schools", "school_id", OnMissing.WARN),
    ("tests", "assessment_date", OnMissing.SKIP),
    ("tests", "standard_score", OnMissing.SKIP),
    ("teachers", "school_id", OnMissing.SKIP),
    ("teachers", "school_year", OnMissing.SKIP),
    ("teachers", "course_name", OnMissing.SKIP),
    ("teachers", "course_no", OnMissing.SKIP),
)

_ENTITY_BY_SHEET_NAME = {
    name: entity.name for entity in ENTITIES for name in entity.sheet_names
}
_ID_COLUMNS = {entity.name: entity.id_column for entity in ENTITIES if entity.id_column}


def is_data_row() -> Column:
    """Return true for bronze data rows and false for sheet marker rows."""
    return col("row_no") > 0


def sheet_entity() -> Column:
    """Map a row's ``sheet_name`` to its entity, or null if the name is unknown."""
    return apply_mapping(normalize_name(col("sheet_name")), _ENTITY_BY_SHEET_NAME)


def id_header() -> Column:
    """Return the id column name of a sheet's ``entity``; null for results, which have none."""
    return apply_mapping(col("entity"), _ID_COLUMNS)


def place_of(name: Column) -> Column:
    """Return the first zero-based index of ``name`` in the ``names`` of `describe_sheets`, or -1."""
    return array_position("names", name).cast("int") - 1


def is_missing_id() -> Column:
    """Return whether a data row, joined to its sheet metadata, has an id column that is null."""
    return (col("id_place") >= 0) & get("cells", "id_place").isNull()


def _get_marker_rows(sheet_rows: DataFrame) -> DataFrame:
    names = transform(
        "headers", lambda header: standardize_name(header, HEADER_ALIASES)
    )
    markers = sheet_rows.filter(col("row_no") == 0)
    return markers.select(*SHEET_KEY, "sheet_name", "headers", names.alias("names"))


def _route_sheets(sheets: DataFrame) -> DataFrame:
    last_index = F.max("sheet_index").over(Window.partitionBy("workbook_id", "entity"))
    status = (
        when(col("entity").isNull(), SKIPPED)
        .when(col("sheet_index") < last_index, SUPERSEDED)
        .otherwise(USED)
    )
    return sheets.withColumn("entity", sheet_entity()).withColumn("status", status)


def describe_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet, with its entity, status and standardized column ``names``.

    A sheet is skipped if its name is unknown, superseded if a later sheet in its workbook maps to
    the same entity, and otherwise used. ``id_place`` is the index of its id column (see `place_of`).
    """
    sheets = _route_sheets(_get_marker_rows(sheet_rows).drop("headers"))
    return sheets.withColumn("id_place", place_of(id_header()))


def build_routing_report(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's entity, status and data row count."""
    row_counts = sheet_rows.groupBy(*SHEET_KEY, "sheet_name").agg(
        count_if(is_data_row()).alias("data_rows")
    )
    return _route_sheets(row_counts).select(
        *SHEET_KEY, "sheet_name", "entity", "status", "data_rows"
    )


def build_header_report(sheet_rows: DataFrame) -> DataFrame:
    """Return each header's normalized and standardized names, flagging collisions within a sheet."""
    headers = _get_marker_rows(sheet_rows).select(
        *SHEET_KEY, "names", posexplode("headers").alias("column_no", "raw_header")
    )
    name = get("names", "column_no")
    return headers.select(
        *SHEET_KEY,
        "column_no",
        "raw_header",
        normalize_name(col("raw_header")).alias("light_name"),
        name.alias("standard_name"),
        (size(F.filter("names", lambda other: other == name)) > 1).alias("collides"),
    )


def find_missing_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return the expected columns missing from each workbook, with their `OnMissing` policy."""
    used_sheet_entry = when(col("status") == USED, struct("entity", "names"))
    workbooks = (
        describe_sheets(sheet_rows)
        .groupBy("workbook_id")
        .agg(
            map_from_entries(collect_list(used_sheet_entry)).alias("names")
        )  # One entry per entity.
    )
    expected_columns = array(
        *(
            struct(lit(entity), lit(name), lit(policy.value))
            for entity, name, policy in EXPECTED_COLUMNS
        )
    )
    actual_columns = try_element_at("names", "entity")
    return (
        workbooks.select(
            "*", inline(expected_columns).alias("entity", "column_name", "policy")
        )
        .filter(
            actual_columns.isNull()
            | ~array_contains(actual_columns, col("column_name"))
        )
        .select(
            "workbook_id",
            "entity",
            "column_name",
            "policy",
            actual_columns.isNull().alias("sheet_missing"),
        )
    )
