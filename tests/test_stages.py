"""Tests for how pipeline stages handle unexpected columns, missing input, failures and reruns."""

from datetime import date
from pathlib import Path

import pytest

from scorelake.audit.ledger import AuditLedger, StageOutcome
from scorelake.audit.tables import RUNS
from scorelake.model import SCHOOLS
from scorelake.plans import gold
from scorelake.plans.run import run, run_stages
from scorelake.sheets.entities import clean_sheets
from scorelake.sources.tables import SHEET_ROWS_SCHEMA
from scorelake.storage import catalog
from scorelake.storage.files import write_parquet
from tests.comparison import collect_sorted_rows

SILVER_TABLES = {
    "students": "VALUES ('S1', 'x'), ('S1', 'y'), ('S2', 'z') AS t(student_id, `room no.`)",
    "teachers": "VALUES ('T1') AS t(teacher_id)",
    "schools": "VALUES ('A') AS t(school_id)",
    "tests": (
        "VALUES ('M1', 'L1', DATE '2025-01-01'), ('M1', 'L1', DATE '2025-01-02')"
        " AS t(assessment_type, assessment_level_id, assessment_date)"
    ),
    "test_details": "VALUES ('M1') AS t(assessment_type)",
    "grading_groups": "VALUES ('L1') AS t(assessment_level_id)",
}


def write_silver(lake, **overrides: str | None) -> None:
    for dataset, query in (SILVER_TABLES | overrides).items():
        if query:
            write_parquet(lake.spark.sql(query), lake.silver(dataset))


def make_bronze_df(spark, *sheets: tuple[str, list[str], list[list[str | None]]]):
    """Build a bronze DataFrame with each sheet in a separate workbook."""
    rows = [
        (workbook_id, "f.xlsx", None, 0, name, row_no, headers, cells)
        for workbook_id, (name, headers, data) in enumerate(sheets)
        for row_no, cells in enumerate([[], *data])
    ]
    return spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)


def test_infers_extra_column_types_and_suffixes_reserved_names(spark, caplog):
    bronze_df = make_bronze_df(
        spark,
        (
            "School",
            ["School ID", "Size", "Opened", "Rare"],
            [["A", "12", "1/2/1990", "kept"]],
        ),
        (
            "SCHOOLS",
            ["opened", "size", "SIZE", "school_id"],
            [[None, "1.5", "ignored", "B"]],
        ),
        ("Schools", ["Row No"], [["7"]]),
        ("Read me", [], []),
    )
    schools_df = clean_sheets(bronze_df, [SCHOOLS])["schools"].kept
    assert collect_sorted_rows(
        schools_df.select("school_id", "opened", "size", "rare", "row_no_sent")
    ) == [
        (None, None, None, None, 7),
        ("A", date(1990, 2, 1), 12.0, "kept", None),
        ("B", None, 1.5, None, None),
    ]
    for warning in ("are skipped", "lack their id column", "have colliding headers"):
        assert f"1 sheets {warning}" in caplog.text


def test_run_stops_on_failure_and_resumes_from_failed_stage(lake):
    ledger = AuditLedger(lake, "run")
    calls = []
    failing_stages = {"second"}

    def make_job(stage: str):
        def run_stage() -> None:
            with ledger.stage(stage):
                calls.append(stage)
                if stage in failing_stages:
                    raise OSError("made up for this test")

        return run_stage

    jobs = {stage: make_job(stage) for stage in ("first", "second", "third")}
    with pytest.raises(OSError):
        run_stages(lake, "run", jobs, resume=True)
    failing_stages.clear()
    run_stages(lake, "run", jobs, resume=True)
    assert calls == ["first", "second", "second", "third"]
    assert ledger.unfinished(list(jobs)) == []
    assert AuditLedger(lake, "another run").unfinished(list(jobs)) == list(jobs)

    ledger.record("first", StageOutcome())
    assert ledger.unfinished(list(jobs)) == ["second", "third"]


def test_run_generates_unique_ids_and_rejects_unknown_stages(lake):
    assert run(lake, "unused", stages=[]) != run(lake, "unused", stages=[])
    with pytest.raises(ValueError, match="platinum"):
        run(lake, "unused", stages=["platinum"])


def test_audit_tables_populate_created_at_on_sql_insert(lake):
    RUNS.create(lake)
    table_name = catalog.get_qualified_table_name(lake, RUNS.name)
    lake.spark.sql(f"INSERT INTO {table_name} (run_id) VALUES ('by hand')")
    assert lake.spark.table(table_name).count() == 1
    AuditLedger(lake, "run").record("stage", StageOutcome())
    RUNS.create(lake)
    assert lake.spark.table(table_name).filter("created_at IS NOT NULL").count() == 2
