"""Tests for how streaming jobs handle late data, restarts and crashes."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from scorelake.streaming import executions
from scorelake.streaming.job import StreamJob
from tests.comparison import collect_sorted_rows
from tests.tables import build_arrow_table, result


def deliver_and_drain(
    job: StreamJob, source_dir: Path, *rows: dict, table: str = "raw_tests"
) -> None:
    file_path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(table, list(rows)), file_path)
    # Backdate each file to a month before the previous one, simulating a copy that preserves mtime.
    os.utime(file_path, (0, (12 - int(file_path.stem)) * 30 * 86_400))
    job.drain()


def crash_and_restart(job: StreamJob) -> None:
    """Simulate a crash between the last batch's write and its checkpoint commit, then restart."""
    commits_dir = Path(job.lake.stream_checkpoint(job.name), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()
    job.drain()


def test_late_record_merges_two_executions(lake, tmp_path):
    start = datetime(2025, 1, 1)

    def make_record(minutes: float, status: str = "FAILED") -> dict:
        return {
            "run_id": "run",
            "stage": "gold_materialization",
            "status": status,
            "row_count": 0,
            "created_at": start + timedelta(minutes=minutes),
        }

    def collect_execution_stats() -> list[tuple]:
        executions_df = executions.read_executions(lake)
        return collect_sorted_rows(
            executions_df.select("record_count", "failure_count", "reached_gold")
        )

    job = executions.track_executions(lake, str(tmp_path))
    deliver_and_drain(
        job,
        tmp_path,
        make_record(0),
        make_record(60, "SUCCESS"),
        make_record(90.001),
        table="run_ledger",
    )
    assert collect_execution_stats() == [(1, 0, True), (1, 1, False), (1, 1, False)]
    deliver_and_drain(
        job,
        tmp_path,
        make_record(30),
        make_record(-5),
        make_record(0),
        table="run_ledger",
    )
    crash_and_restart(job)
    assert collect_execution_stats() == [(1, 1, False), (4, 3, True)]
