"""Helpers for building source tables in tests. All names, ids and messages are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorelake.model import ENTITIES
from scorelake.sources import tables

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SCHEMAS = {
    **{f"raw_{entity.name}": tables.get_raw_schema(entity) for entity in ENTITIES},
    "workbooks": tables.WORKBOOKS_SCHEMA,
    "sheet_rows": tables.SHEET_ROWS_SCHEMA,
    "run_ledger": tables.RUN_LEDGER_SCHEMA,
}

_NAN = float("nan")
_VALID_DATES = [
    "1/2/2024",
    "01/02/2024",
    "29/02/2024",
    "1/8/2023",
    "31/7/2024",
    "1/8/2024",
]
_EDGE_DATES = [
    "31/08/2025",
    "01/09/2025",
    "21/09/1677",
    "22/09/1677",
    "11/04/2262",
    "12/04/2262",
]
_INVALID_DATES = [
    "31/02/2024",
    "2024-02-01",
    "01/02/24",
    "1/2/2024 ",
    "1/2/2024\n",
    "001/2/2024",
    "",
]

# Values to sample for each column. Repeated values simulate hot keys.
_SAMPLE_VALUES = {
    "student_id": [
        "S1",
        "S1",
        "S1",
        "S1",
        "S2",
        "S3",
        "S4",
        "s1",
        " S1",
        "",
        "𝒮",
        "Ｓ",
        None,
    ],
    "student_name": ["Ana", "Ana", "ana", "Zoë", "Zoë", "", None],
    "birth_year": [2010, 2011, None],
    "teacher_id": ["T1", "T1", "T2", "T3", "S1", "", None],
    "teacher_name": ["Kim", "Kim", "Lee", None],
    "school_id": ["A", "A", "A", "B", "C", "a", "", None],
    "school_name": ["North", "North", "South", "", None],
    "municipality": ["Hill", "HILL", None],
    "school_year": ["2024/25", "2024/25", "2023/24", "2023-24", "", None],
    "course_name": ["Maths", "Maths", "Art", "art", None],
    "course_no": ["1", "2", "", None],
    "assessment_type": ["M1", "M1", "M2", "A1", "A2", "m1", "", None],
    "test_id": ["X", "Y", "Z", None],
    "test_name": ["Sums", "Sums", "Colours", None],
    "assessment_level_id": ["L1", "L1", "L2", "L3", "L4", "", None],
    "grading_group": ["low", "high", "Top", None],
    "score_min": [0.0, 0.0, 55.0, 70.0, _NAN, None],
    "score_max": [54.0, 69.0, 100.0, 100.0, _NAN, None],
    "assessment_date": [
        *_VALID_DATES,
        *_VALID_DATES,
        "5/5/2022",
        *_EDGE_DATES,
        *_INVALID_DATES,
        None,
    ],
    "standard_score": [
        0.0,
        -0.0,
        20.0,
        54.0,
        54.5,
        55.0,
        61.125,
        100.0,
        -1.0,
        1e6,
        _NAN,
        None,
    ],
    "note": [None, None, None, None, "", "1:a", "two\nlines ", "🙂" * 300],
}
# The first timestamp falls in the North American daylight saving time gap.
_ARRIVAL_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 31, 23, 59, 59, 999_999),
    datetime(2024, 8, 1),
    datetime(2025, 1, 1),
    datetime(2025, 7, 1),
]
_EXTRA_CELLS = {
    "Weight": ["1", "2.5", None],
    "Room No.": ["7", "007"],
    "Retake": ["TRUE", "FALSE", None],
    "Entered On": ["1/2/2024", None],
    "PRÜFER `x`": ["12", None],
    "Grading Group Key": ["3"],
    "School ID": ["A"],
    "Test ID": ["X"],
    "Assessment Level ID": ["L1"],
    "Row No": ["9", None],
    " ": ["stray", None],
    "Spare": [None],
}


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, using the named source table's schema."""
    fields = (column.split() for column in _SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all source tables to a directory as Parquet; omitted tables are written empty."""
    for table in _SCHEMAS:
        pq.write_table(
            build_arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def _generate_entity_rows(
    rng: random.Random, columns: list[str], size: int
) -> list[dict]:
    records = [
        {name: rng.choice(_SAMPLE_VALUES[name]) for name in columns}
        for _ in range(size)
    ]
    records += rng.choices(records, k=size // 4) + records[:1] * (size // 2)
    if "assessment_date" in columns:
        records.append(dict.fromkeys(columns, "never listed") | {"standard_score": 1.0})
    row_ids = rng.sample(range(-size, 10**12), len(records))
    return [
        {"row_id": row_id, "received_at": rng.choice(_ARRIVAL_TIMES), **record}
        for row_id, record in zip(row_ids, records, strict=True)
    ]


def _add_formatting_noise(rng: random.Random, name: str) -> str:
    variant = rng.choice([name, name.upper(), name.replace("_", " ").title()])
    return (
        rng.choice(["", "", " "]) + variant + rng.choice(["", "", "\t", "\xa0", "\n"])
    )


def _generate_sheet(
    rng: random.Random,
) -> tuple[str, list[str], list[list[str | None]]]:
    entity = rng.choice(ENTITIES)
    columns = [
        (
            _add_formatting_noise(
                rng,
                name.replace("ment_level", rng.choice(["ment_level", "ement_level"])),
            ),
            [
                None if value is None else str(value)
                for value in _SAMPLE_VALUES[name][:3] + [None]
            ],
        )
        for name in [
            *entity.columns,
            *rng.sample(list(entity.columns), rng.randrange(2)),
        ]
        if rng.random() < 0.85
    ]
    if "standard_score" in entity.columns and rng.random() < 0.5:
        columns.append(
            ("Standard Score", ["absent", "61,5", "061.50", "1e3", " 5", "-7"])
        )
    columns += rng.sample(list(_EXTRA_CELLS.items()), rng.randrange(3))
    rng.shuffle(columns)
    rows = [
        [rng.choice(values) for _, values in columns] for _ in range(rng.randrange(7))
    ]
    name = rng.choice([*entity.sheet_names * 4, "grading_group", "Notes"])
    return (
        _add_formatting_noise(rng, name),
        [header for header, _ in columns],
        rows + rows[:1],
    )


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    sheet_rows, sheets = [], []
    for workbook_id in range(1, 13):
        resubmitted_sheets = [
            (name, headers, rows[1:] + rows[-1:]) for name, headers, rows in sheets[:3]
        ]
        sheets = [*(_generate_sheet(rng) for _ in range(5)), *resubmitted_sheets]
        if workbook_id % 2:
            sheets.append(("Tests", [], []))
        workbook_metadata = {
            "workbook_id": workbook_id,
            "file_name": rng.choice(["a.xlsx", "a.xlsx", "a.xlsx", "A.xlsx"]),
            "received_at": rng.choice(_ARRIVAL_TIMES[:2]),
        }
        sheet_rows += [
            workbook_metadata
            | {"sheet_index": index, "sheet_name": name, "headers": headers}
            | {"row_no": row_no, "cells": cells}
            for index, (name, headers, rows) in enumerate(sheets)
            for row_no, cells in enumerate([[], *rows])
        ]
    return sheet_rows


def result(row_id: int, year: int = 2024, **overrides: object) -> dict:
    """Return a valid raw result received on January 1 of `year`, with optional field overrides."""
    return {
        "row_id": row_id,
        "received_at": datetime(year, 1, 1),
        "student_id": "S1",
        "teacher_id": "T1",
        "school_id": "A",
        "school_year": "2023/24",
        "assessment_type": "M1",
        "assessment_level_id": "L1",
        "assessment_date": "1/2/2024",
        "standard_score": 60.0,
        "note": None,
    } | overrides


def create_results_df(spark: SparkSession, *results: dict) -> DataFrame:
    """Create a DataFrame from records built by `result`."""
    return spark.createDataFrame(
        build_arrow_table("raw_tests", list(results)), _SCHEMAS["raw_tests"]
    )


def make_student_record(
    row_id: int, year: int, student_id: str | None, name: str | None
) -> dict:
    """Return a raw student record received on January 1 of `year`."""
    return {
        "row_id": row_id,
        "received_at": datetime(year, 1, 1),
        "student_id": student_id,
        "student_name": name,
    }


def create_students_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from records built by `make_student_record`."""
    return spark.createDataFrame(
        build_arrow_table("raw_students", list(rows)), _SCHEMAS["raw_students"]
    )
