"""Test batch and streaming workbook ingestion. The corrupt files are synthetic."""

import os
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from scorelake.plans import queries
from scorelake.sources.tables import WORKBOOKS_SCHEMA
from scorelake.streaming import workbooks as workbook_stream
from tests.comparison import collect_sorted_rows
from tests.workbooks import corrupt_workbook, build_text_workbook

TWO_ROW_WORKBOOK = build_text_workbook({"Schools": [["School ID"], ["A"], ["B"]]})
VALID_FILES = [
    "a.xlsx",
    "_final.xlsx",
    ".draft.xlsx",
    "_late/b.xlsx",
    "x/y/[c].XLSX",
    "_k=v.xlsx",
]
INVALID_FILES = {
    "_empty": (b"", "empty"),
    "a.xlsx._COPYING_": (TWO_ROW_WORKBOOK, "unfinished upload"),
    "lzma.xlsx": (
        corrupt_workbook(TWO_ROW_WORKBOOK, zipfile.ZIP_LZMA),
        "damaged or not a workbook",
    ),
}


@pytest.fixture(scope="module")
def archive(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist()


def select_sorted_tuples(rows, columns) -> list[tuple]:
    return sorted(tuple(row[name] for name in columns) for row in rows)


def test_stream_records_each_unreadable_file_once(lake, tmp_path, configure):
    configure("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for name, content in {
        "empty.xlsx": b"",
        "cut.xlsx": TWO_ROW_WORKBOOK[:99],
        "a.xlsx": TWO_ROW_WORKBOOK,
    }.items():
        (tmp_path / name).write_bytes(content)
        workbook_stream.land_workbooks(lake, str(tmp_path)).drain()
    unreadable_df = workbook_stream.read_unreadable_files(lake).select(
        "file_name", "problem"
    )
    assert collect_sorted_rows(unreadable_df) == [
        ("cut.xlsx", "damaged or not a workbook"),
        ("empty.xlsx", "empty"),
    ]
    assert workbook_stream.read_landed_rows(lake).count() == 3
