"""Test the shuffles, broadcasts and memory usage of jobs. All rows and files are synthetic."""

import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from scorelake import cleaning
from scorelake.incremental import results
from scorelake.incremental.students import link_pending_results
from scorelake.incremental.years import ResultsByYear
from scorelake.model import TESTS
from scorelake.modeling.history import CUTOFF, features_as_of
from scorelake.modeling.queries import score_prediction
from scorelake.operators import effects
from scorelake.operators.cleanse import deduplicate_rows
from scorelake.operators.ordering import with_row_number
from scorelake.plans import gold
from scorelake.storage.commits import KeyedTable
from scorelake.storage.years import write_partitioned_by_year
from scorelake.warehouse import star
from scorelake.warehouse.queries import declared_tables_load, fact_tests
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.tables import result, create_results_df

# One result for each of 200 students, plus a duplicate of the first.
RESULTS = [result(row_id, student_id=f"S{row_id % 200}") for row_id in range(201)]


def count_shuffled_rows(df, *columns: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles containing all given columns."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        total = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def steps(spark, monkeypatch) -> list[tuple[str, int]]:
    """Record the physical plan and stored row count for each step of a fit."""
    recorded_steps = []
    original_store = effects.step_store(spark)

    def spy_store(df):
        stored_df = original_store(df)
        recorded_steps.append((get_physical_plan(df), stored_df.count()))
        return stored_df

    monkeypatch.setattr(effects, "step_store", lambda _: spy_store)
    return recorded_steps


def test_multi_block_fit_does_not_broadcast_effects(spark, monkeypatch, steps):
    monkeypatch.setattr(effects, "MIN_ROWS_PER_BUCKET", 1)
    factor_exprs = (
        "string(id % 300) student",
        "concat('a:', id % 3) paper",
        "string(id % 7) teacher",
    )
    scores_df = spark.range(1200).selectExpr(
        *factor_exprs, "double(hash(id) % 20) score"
    )
    factors = scores_df.columns[:3]
    effects_df = effects.fit_fixed_effects(
        scores_df, factors, col("score"), effects.LINEAR, 5.0, 1e-3
    )
    assert not any("Broadcast" in plan for plan, _ in steps)

    effects_by_level = {
        (factor, level): effect
        for factor, level, effect in collect_sorted_rows(effects_df)
    }
    gradients = Counter(
        {level: 5 * effect for level, effect in effects_by_level.items()}
    )
    for *factor_values, score in collect_sorted_rows(scores_df):
        levels = list(zip(factors, factor_values))
        gradients.update(
            dict.fromkeys(levels, sum(map(effects_by_level.get, levels)) - score)
        )
    assert len(effects_by_level) == 310 and max(map(abs, gradients.values())) <= 5e-3


def test_student_effects_are_not_materialized_at_every_step(spark, steps):
    attempts_df = spark.range(900).selectExpr(
        "string(id % 300) s", "string(id % 7) p", "id > 200 ok"
    )
    effects_df = effects.fit_fixed_effects(
        attempts_df, ["s", "p"], col("ok"), effects.LOGISTIC, 1.0, 5e-3
    )
    assert {row_count for _, row_count in steps} == {7}
    assert effects_df.count() == 307


def test_cleaning_shuffles_only_duplicate_results(spark):
    cleaned_df = cleaning.clean_table(create_results_df(spark, *RESULTS), TESTS).kept
    assert count_shuffled_rows(cleaned_df, "student_id") == 2
    assert collect_sorted_rows(cleaned_df.select("row_id")) == [
        (row_id,) for row_id in range(200)
    ]


@pytest.mark.parametrize("word_bits", [0, 20])
def test_prefilter_preserves_deduplication_output_even_when_saturated(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr("scorelake.operators.sieve.WORD_BITS", word_bits)
    df = spark.range(900).selectExpr(
        "id row_id",
        "nullif(id % 601, 0) a",
        "array(0D, -0D, double('NaN'), double('NaN'), NULL, NULL)[int(id % 6)] b",
    )
    prefiltered_df = deduplicate_rows(df, count_as="copies", sift=True)
    expected_df = deduplicate_rows(df, count_as="copies")
    assert prefiltered_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(prefiltered_df.drop("b")) == collect_sorted_rows(
        expected_df.drop("b")
    )


def test_constraint_checks_do_not_shuffle_full_fact_rows(
    spark, lake, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = {dim.table: spark.range(3).toDF(dim.key) for dim in star.RESULT_DIMENSIONS}
    foreign_key_exprs = (
        f"nullif(id % 5, 0) {dim.key}" for dim in star.RESULT_DIMENSIONS
    )
    primary_key_expr = "if(id < 2, NULL, least(id, 97)) test_result_key"
    tables[star.FACT_TEST_RESULTS] = spark.range(100).selectExpr(
        primary_key_expr, *foreign_key_exprs
    )
    monkeypatch.setattr(gold, "read_gold", lambda _, table: tables[table])
    checks_df = gold.check_constraints(lake)
    assert count_shuffled_rows(checks_df, "student_key", "teacher_key") == 0
    fact_checks = [
        row for row in checks_df.collect() if row.dataset == star.FACT_TEST_RESULTS
    ]
    assert {
        (row.expectation, row.element_count, row.unexpected_count)
        for row in fact_checks
    } == {
        ("not_null", 100, 2),
        ("unique", 100, 5),
        ("linked", 100, 20),
        ("foreign_key", 100, 40),
    }


def test_append_shuffles_only_candidate_duplicates(spark, lake, monkeypatch):
    results.append_results(
        lake, create_results_df(spark, *RESULTS[1:50]), 2024, "first"
    )
    shuffled_row_counts = []
    original_materialize = results.materialize

    def spy_materialize(df):
        shuffled_row_counts.append(count_shuffled_rows(df, "student_id"))
        return original_materialize(df)

    monkeypatch.setattr(results, "materialize", spy_materialize)
    batch_df = create_results_df(spark, RESULTS[0], *RESULTS[49:])
    assert results.append_results(lake, batch_df, 2024, "second").row_count == 151
    assert 0 < sum(shuffled_row_counts) < 10


def get_compression_codecs(table_dir: Path) -> set[str]:
    return {path.suffixes[-2] for path in table_dir.rglob("part-*.parquet")}


def test_year_partitions_use_zstd_unless_session_sets_codec(spark, tmp_path, configure):
    write_partitioned_by_year(create_results_df(spark, *RESULTS), str(tmp_path))
    assert get_compression_codecs(tmp_path) == {".zstd"}
    configure("spark.sql.parquet.compression.codec", "snappy")
    write_partitioned_by_year(create_results_df(spark, *RESULTS), str(tmp_path))
    assert get_compression_codecs(tmp_path) == {".snappy"}


def test_row_numbering_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("scorelake.operators.ordering.MAX_ROWS_PER_TASK", 500)
    numbered_df = with_row_number(spark.range(10_000), ["id"], "key", start=0)
    rows = collect_sorted_rows(numbered_df.withColumn("task", spark_partition_id()))
    assert all(position == key for position, key, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1000


@pytest.fixture
def moved_by_commits(monkeypatch) -> list[int]:
    """Record the number of shuffled rows with a `student_id` column per `KeyedTable` commit."""
    shuffled_row_counts = []
    original_commit = KeyedTable.commit

    def spy_commit(table, df, number=None):
        shuffled_row_counts.append(count_shuffled_rows(df, "student_id"))
        return original_commit(table, df, number)

    monkeypatch.setattr(KeyedTable, "commit", spy_commit)
    return shuffled_row_counts


def test_merge_and_read_shuffle_only_duplicate_keys(spark, lake, moved_by_commits):
    results.merge_corrections(lake, create_results_df(spark, *RESULTS[:100]), "first")
    results.merge_corrections(lake, create_results_df(spark, *RESULTS[100:]), "second")
    current_df = results.current_results(lake).read()
    assert sum(moved_by_commits) + count_shuffled_rows(current_df, "student_id") < 10
    assert collect_sorted_rows(current_df.select("row_id")) == [
        (row_id,) for row_id in range(1, 201)
    ]


@pytest.mark.parametrize(("limit", "shuffles"), [(star.MAX_BROADCAST_BYTES, 0), (0, 1)])
def test_facts_are_shuffled_only_for_large_dimensions(
    spark, monkeypatch, configure, limit, shuffles
):
    monkeypatch.setattr(star, "MAX_BROADCAST_BYTES", limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    grading_groups_df = spark.sql("SELECT 1L grading_group_key, 'good' grading_group")
    tables = {star.DIM_GRADING_GROUP.table: grading_groups_df} | {
        dim.table: spark.sql(
            f"VALUES ('S1', 4L), ('S1', 3L) AS t({dim.natural_id}, {dim.key})"
        )
        for dim in star.RESULT_DIMENSIONS
    }
    key_exprs = "row_id fact_test_key", "row_id grading_group_key", "note test_id"
    facts_df = star.build_fact_test_results(
        create_results_df(spark, *RESULTS[:2]).selectExpr("*", *key_exprs), tables
    )
    assert (
        get_physical_plan(facts_df).count("hashpartitioning(coalesce(student_id")
        == shuffles
    )
    assert collect_sorted_rows(facts_df.select("test_result_key", "student_key")) == [
        (0, None),
        (1, 3),
    ]


def test_linking_pending_results_shuffles_only_duplicates(spark, lake, monkeypatch):
    monkeypatch.setattr("scorelake.incremental.students.materialize", lambda df: df)
    late_student_df = create_results_df(spark, result(1, 2025))
    link_status_df = link_pending_results(
        lake, create_results_df(spark, *RESULTS), late_student_df
    )
    assert count_shuffled_rows(link_status_df, "standard_score") == 2
    assert Counter(row.status for row in link_status_df.collect()) == {
        "pending": 199,
        "linked": 1,
    }


def test_features_deduplicate_results_without_full_shuffle(spark):
    features_df = features_as_of(create_results_df(spark, *RESULTS), CUTOFF)
    assert count_shuffled_rows(features_df, "note") == 2
    assert [row.result_count for row in features_df.collect()] == [1] * 200


def test_reloaded_year_partition_uses_zstd(spark, tmp_path):
    table = ResultsByYear(spark, str(tmp_path))
    table.reload(create_results_df(spark, *RESULTS), "2023/24")
    assert get_compression_codecs(tmp_path) == {".zstd"} and table.read().count() == 201
