"""Tests for commit logs, quarantine tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length

from scorelake.session import run_concurrently
from scorelake.storage.commits import AppendTable, KeyedTable, SnapshotTable
from scorelake.storage.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    temporary,
)
from tests.comparison import collect_sorted_rows

SCHEMA = "k string, v int"


def make_key_value_df(spark, values: str):
    return spark.sql(f"VALUES {values} AS t(k, v)")


def test_commit_is_idempotent_per_commit_number(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().count() == 0
    table.commit(make_key_value_df(spark, "('a', 1)"), 0)
    assert collect_sorted_rows(
        table.commit(make_key_value_df(spark, "('a', 2)"), 0)
    ) == [("a", 1)]
    table.commit(make_key_value_df(spark, "('b', 3)"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path), SCHEMA).read()) == [
        ("b", 3)
    ]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.commit(make_key_value_df(spark, "('0', 1)"))
    failing_df = spark.range(0, 9, 1, 9).selectExpr(
        "id k", "if(id < 8, 5, raise_error('stop')) v"
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df)
    assert collect_sorted_rows(table.read()) == [("0", 1)]
    table.commit(make_key_value_df(spark, "('0', 2)"))
    assert collect_sorted_rows(table.read()) == [("0", 2)]


def test_reads_latest_version_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after=2)
    for values in (
        "('a', 1), ('b', 1), (NULL, 1)",
        "('a', 2)",
        "(NULL, 3)",
        "('b', NULL)",
    ):
        table.commit(make_key_value_df(spark, values))
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 2), ("b", None)]
    assert table.read_versions().count() == 4
    current_df = table.with_current(spark.sql("VALUES (NULL), ('c') AS t(k)"), "v")
    assert collect_sorted_rows(current_df.select("k", "current.v")) == [
        (None, 3),
        ("c", None),
    ]


def test_compacts_only_partitions_over_threshold_and_stops_reading_superseded_files(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], length("k"), compact_after=2
    )
    for values in ("('a', 1), ('bb', 1)", "('a', 2)", "('c', 3)", "('ddd', 4)"):
        table.commit(make_key_value_df(spark, values))
    assert [path.name for path in tmp_path.glob("base-*/part=*")] == ["part=1"]
    assert [path.rpartition("/")[2] for path in table.superseded()] == ["part=1"] * 3
    active_dirs = {Path(file).parent.parts[-2:] for file in table.read().inputFiles()}
    assert active_dirs.isdisjoint(
        Path(directory).parts[-2:] for directory in table.superseded()
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("bb", 1),
        ("c", 3),
        ("ddd", 4),
    ]


def test_next_key_avoids_data_scan_and_recovers_from_missing_metadata(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, numbered_by="v")
    assert table.next_key() == 1
    for values in ("('a', 7)", "('b', 3)"):
        table.commit(make_key_value_df(spark, values))
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("made up for this test: not Parquet")
    assert table.next_key() == 8
    AppendTable(spark, str(tmp_path), SCHEMA).commit(
        make_key_value_df(spark, "('not noted', 9)")
    )
    assert table.next_key() == 10


def test_rerun_overwrites_only_its_own_quarantined_rows(spark, lake):
    quarantine = lake.quarantine("tests")
    run_ids = [
        "007",
        "..",
        "a/b",
        "a%2Fb",
        "manual__2025-01-01T06:00:00+00:00",
        "prüfung",
    ]
    for run_id in run_ids:
        quarantine.replace(run_id, spark.range(1))
    quarantine.replace("a/b", spark.range(5, 6))
    quarantine.replace("..", spark.range(0))
    expected = [
        (run_id, 5 if run_id == "a/b" else 0) for run_id in run_ids if run_id != ".."
    ]
    assert collect_sorted_rows(quarantine.read_all().select("run_id", "id")) == sorted(
        expected
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    paths_before = set(Path(checkpoint_dir).iterdir())
    with temporary(spark, spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        assert materialized_df.count() == 3
    assert set(Path(checkpoint_dir).iterdir()) == paths_before


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
