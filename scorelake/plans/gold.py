"""Gold stages: build the star schema and publish it as Parquet files and catalog tables.

Each stage publishes its tables as one release, so readers keep the previous one if a build fails.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorelake.audit.ledger import (
    GOLD_STAGE,
    REPORTING_STAGE,
    AuditLedger,
    StageOutcome,
)
from scorelake.model import GRADING_GROUPS, TEST_DETAILS, TESTS
from scorelake.operators.frames import count_total_rows, union_all
from scorelake.plans.quality import check_datasets
from scorelake.plans.silver import read_silver
from scorelake.plans.validation import validate_run
from scorelake.quality.rules import (
    LINKED,
    Rule,
    flag_rule_violations,
    foreign_key,
    foreign_key_populated,
    not_null,
    unique,
)
from scorelake.quality.summary import expectation_results, tally
from scorelake.session import map_concurrently, run_concurrently
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import scratch_scope
from scorelake.warehouse import star
from scorelake.warehouse.published import (
    STAR_DIMENSIONS,
    STAR_TABLES,
    read_gold,
    reporting_releases,
    star_releases,
)


def build_gold(
    lake: Lake, run_id: str, silver: Mapping[str, DataFrame] | None = None
) -> StageOutcome:
    """Publish the four dimensions and ``fact_tests``, and audit their total row count.

    ``silver`` maps the six entity names to cleaned DataFrames. Defaults to the lake's silver layer.
    """
    with AuditLedger(lake, run_id).stage(GOLD_STAGE) as outcome:
        silver = silver or read_silver(lake)
        tests = silver[TESTS.name]
        test_details = silver[TEST_DETAILS.name]
        star.require_join_columns(tests, test_details, silver[GRADING_GROUPS.name])
        with star_releases(lake).publish(run_id) as write:

            def build_tables(dimension: star.Dimension) -> list[DataFrame]:
                dim_df = write(
                    dimension.table, dimension.build(silver[dimension.entity.name])
                )
                if dimension is not star.DIM_GRADING_GROUP:
                    return [dim_df]
                facts = star.build_fact_tests(tests, test_details, dim_df)
                return [dim_df, write(star.FACT_TESTS, facts)]

            table_groups = map_concurrently(lake.spark, build_tables, STAR_DIMENSIONS)
            outcome.row_count = count_total_rows(
                table for tables in table_groups for table in tables
            )
    return outcome


def build_reporting_tables(lake: Lake, run_id: str) -> StageOutcome:
    """Publish ``dim_test`` and ``fact_test_results``, and audit their total row count.

    Facts that fail the score band check are then copied to quarantine, and the results of
    `validate_run` are stored. Neither check blocks the run.
    """
    spark = lake.spark
    with AuditLedger(lake, run_id).stage(REPORTING_STAGE) as outcome, scratch_scope(
        spark
    ):
        gold = {table: read_gold(lake, table) for table in STAR_TABLES}
        silver = read_silver(lake)
        with reporting_releases(lake).publish(run_id) as write:
            dim_test = write(
                star.DIM_TEST.table, star.DIM_TEST.build(silver[TEST_DETAILS.name])
            )
            gold[star.DIM_TEST.table] = dim_test
            facts = star.build_fact_test_results(gold[star.FACT_TESTS], gold)
            facts = write(star.FACT_TEST_RESULTS, facts)
        outcome.row_count, *_ = run_concurrently(
            spark,
            lambda: count_total_rows([dim_test, facts]),
            lambda: check_datasets(
                lake, run_id, REPORTING_STAGE, [star.FACT_TEST_RESULTS]
            ),
            lambda: validate_run(lake, run_id, silver, facts),
        )
    return outcome


def check_constraints(lake: Lake) -> DataFrame:
    """Count the rows that violate each primary and foreign key of the reporting tables.

    Null foreign keys are allowed. The ``linked`` expectation counts them and always succeeds.
    Each key column is pre-aggregated by value to avoid joining the full fact table.
    """
    primary_keys = {dim.table: dim.key for dim in star.RESULT_DIMENSIONS}
    primary_keys[star.FACT_TEST_RESULTS] = "test_result_key"
    tables = {table: read_gold(lake, table) for table in primary_keys}

    def count_violations(table: str, key: str, *rules: Rule) -> DataFrame:
        return tally(
            table,
            flag_rule_violations(tables[table].groupBy(key).count(), rules),
            rules,
            "count",
        )

    def unique_by_count(key: str) -> Rule:
        return replace(unique(key), broken=col("count") > 1, prepare=None)

    violation_counts = [
        count_violations(t, key, not_null(key), unique_by_count(key))
        for t, key in primary_keys.items()
    ]
    for dim in star.RESULT_DIMENSIONS:
        fk_rule = foreign_key(dim.key, tables[dim.table])
        violation_counts.append(
            count_violations(
                star.FACT_TEST_RESULTS, dim.key, foreign_key_populated(dim.key), fk_rule
            )
        )
    results = expectation_results(union_all(violation_counts))
    return results.withColumn(
        "success", col("success") | (col("expectation") == LINKED)
    )
