"""Tests for incremental batch loads."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from scorelake.audit.tables import RUNS
from scorelake.incremental import results, students
from scorelake.incremental.batches import split_by_year
from scorelake.incremental.years import ResultsByYear
from tests.comparison import collect_sorted_rows
from tests.tables import (
    make_student_record,
    create_students_df,
    result,
    create_results_df,
)


def test_splits_batches_by_calendar_year(spark):
    df = create_results_df(
        spark,
        result(1, 2025),
        result(2, received_at=datetime(2023, 12, 31, 23, 59, 59)),
    )
    batches = [
        (year, collect_sorted_rows(batch_df.select("row_id")))
        for year, batch_df in split_by_year(df)
    ]
    assert batches == [(2023, [(2,)]), (2025, [(1,)])]


def test_append_deduplicates_results_and_continues_key_sequence(spark, lake):
    first_df = create_results_df(
        spark, result(9, note="b"), result(7, standard_score=None), result(8, note="b")
    )
    second_df = create_results_df(
        spark, result(1, standard_score=float("nan")), result(2, note="c")
    )
    for year, batch_df in ((2023, first_df), (2024, second_df), (2024, second_df)):
        results.append_results(lake, batch_df, year, "run")
    stored_df = (
        results.appended_results(lake)
        .read()
        .select("result_key", "row_id", "load_year")
    )
    assert collect_sorted_rows(stored_df) == [(1, 7, 2023), (2, 8, 2023), (3, 2, 2024)]
    assert [
        row.row_count for row in RUNS.read(lake).orderBy("created_at").collect()
    ] == [2, 1, 0]


def test_corrections_merge_by_arrival_time_regardless_of_batch_order(spark, lake):
    late_df = create_results_df(
        spark, result(1, 2025, standard_score=None, assessment_date="01/02/2024")
    )
    early_df = create_results_df(
        spark, result(2, 2024, standard_score=40.0), result(3, assessment_date="soon")
    )
    for run_id, batch_df in (
        ("late", late_df),
        ("early", early_df),
        ("early", early_df),
    ):
        results.merge_corrections(lake, batch_df, run_id)
    table = results.current_results(lake)
    columns = ["exam_date", "row_id", "standard_score", "first_score", "corrected"]
    current_df = table.read().select(columns)
    assert collect_sorted_rows(current_df) == [(date(2024, 2, 1), 1, None, 40.0, True)]
    assert table.read_versions().count() == 2
    rejected_df = lake.quarantine("results_without_sitting").read_all()
    assert collect_sorted_rows(rejected_df.select("run_id", "row_id")) == [("early", 3)]


def test_student_keys_are_stable_across_upserts_and_replays(spark, lake):
    first_df = create_students_df(
        spark,
        make_student_record(5, 2023, "B", "Bo"),
        make_student_record(6, 2023, "A", "Al"),
    )
    second_df = create_students_df(
        spark,
        make_student_record(1, 2024, "C", "Cy"),
        make_student_record(2, 2024, "A", None),
        make_student_record(3, 2024, None, "?"),
    )
    for run_id, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("first", first_df),
    ):
        students.upsert_students(lake, batch_df, run_id)
    dimension_df = students.current_students_table(lake).read()
    columns = ["student_key", "student_name", "year(first_seen_at)", "year(updated_at)"]
    assert collect_sorted_rows(dimension_df.selectExpr(columns)) == [
        (1, "Bo", 2023, 2023),
        (2, None, 2023, 2024),
        (3, "Cy", 2024, 2024),
    ]
    assert collect_sorted_rows(
        lake.quarantine("students_without_id").read_all().select("row_id")
    ) == [(3,)]


def test_small_batch_reads_only_affected_partitions(spark, lake):
    def load_batch(row_ids: range, score: float) -> None:
        dates = {
            row_id: f"{1 + row_id % 10}/{1 + row_id // 10}/2024" for row_id in row_ids
        }
        rows = (
            result(row_id, assessment_date=day, standard_score=score)
            for row_id, day in dates.items()
        )
        batch_df = create_results_df(spark, *rows)
        results.append_results(lake, batch_df, 2024, "run")
        results.merge_corrections(
            lake, batch_df.withColumn("row_id", batch_df.row_id + score), "run"
        )
        students_df = create_students_df(
            spark,
            *(
                make_student_record(row_id, 2024, f"S{row_id // 10}", "Al")
                for row_id in row_ids
            ),
        )
        students.upsert_students(lake, students_df, "run")

    load_batch(range(10), 40.0)
    affected_partitions = {
        (path.parts[-3], path.name) for path in Path(lake.root).rglob("part=*")
    }
    load_batch(range(10, 50), 40.0)
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(lake.root).rglob("part=*/*.parquet")
        if (path.parts[-4], path.parts[-2]) not in affected_partitions
    }
    assert len({path.parts[-4] for path in unaffected_files}) == 3
    for path in unaffected_files:
        path.write_text("made up for this test: not Parquet")
    load_batch(range(10), 70.0)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert results.appended_results(lake).read().count() == 60
    assert results.current_results(lake).read().filter("corrected").count() == 10


def test_pending_result_is_linked_to_late_arriving_student(spark, lake):
    results_df = create_results_df(
        spark, result(1, 2023), result(2, student_id="S9"), result(3, student_id=None)
    )
    pending_df = students.link_pending_results(
        lake, results_df, create_students_df(spark)
    )
    assert collect_sorted_rows(pending_df.select("row_id", "status")) == [
        (1, "pending"),
        (2, "pending"),
    ]

    students_df = create_students_df(spark, make_student_record(8, 2024, "S1", "Al"))
    second_run_df = students.link_pending_results(
        lake, create_results_df(spark), students_df
    )
    assert collect_sorted_rows(
        second_run_df.select("row_id", "student_row_id", "wait_days")
    ) == [
        (1, 8, 365),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        students.pending_results_table(lake).read().select("row_id")
    ) == [(2,)]


def test_year_reload_leaves_other_partitions_untouched(spark, tmp_path):
    years = ["2023/24", "2024/25", "2024~2F25", "", None, "(none)", "ü *"]
    table = ResultsByYear(spark, str(tmp_path))
    table.write(
        create_results_df(
            spark,
            *(result(row_id, school_year=year) for row_id, year in enumerate(years)),
        )
    )
    assert collect_sorted_rows(table.read().select("row_id", "school_year")) == list(
        enumerate(years)
    )
    untouched_files = sorted(tmp_path.glob("*2023*/*"))

    new_df = create_results_df(
        spark, result(10, school_year="2024/25"), result(11, school_year="2023/24")
    )
    for year in ("2024/25", "2024/25", None, "ü *"):
        table.reload(new_df, year)
    assert collect_sorted_rows(table.read().select("row_id")) == [
        (0,),
        (2,),
        (3,),
        (5,),
        (10,),
    ]
    assert collect_sorted_rows(table.read("", "2024/25").select("row_id")) == [
        (3,),
        (10,),
    ]
    assert untouched_files and sorted(tmp_path.glob("*2023*/*")) == untouched_files


def test_failed_reload_preserves_existing_partition(spark, tmp_path):
    table = ResultsByYear(spark, str(tmp_path))
    table.write(create_results_df(spark, result(1)))
    failing_df = spark.range(0, 9, 1, 9).selectExpr(
        "if(id < 8, id, raise_error('stop')) row_id", "'2023/24' school_year"
    )
    with pytest.raises(PySparkException):
        table.reload(failing_df, "2023/24")
    assert collect_sorted_rows(table.read().select("row_id")) == [(1,)]
