"""Data-quality checks that run directly on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorelake.audit.ledger import FIRST_RUN_ID
from scorelake.cleaning import read_clean
from scorelake.model import (
    ASSIGNMENT_KEY,
    ENTITIES,
    GRADING_GROUPS,
    LEVEL_ID,
    REPORTING_DATE,
    TEACHERS,
    TEST_DETAILS,
    TESTS,
)
from scorelake.operators.cleanse import deduplicate_rows
from scorelake.operators.frames import union_all
from scorelake.operators.profiling import profile_columns
from scorelake.quality import keys, results, rules
from scorelake.sources.tables import read_raw
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import materialize
from scorelake.warehouse import star
from scorelake.warehouse.adhoc import read_counted_facts, read_fact_inputs

SAMPLE_SIZE = 5
SAMPLE_SEED = 42


def tests_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate test results, keeping the first occurrence and the number of copies."""
    return deduplicate_rows(read_raw(spark, data_dir, TESTS), count_as="copy_count")


def tests_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and uniqueness of each data column in the raw results."""
    return profile_columns(read_raw(spark, data_dir, TESTS).select(*TESTS.columns))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with a duplicate id, for entities with a single-column key."""
    return union_all(
        keys.find_duplicate_key_rows(
            read_clean(spark, data_dir, entity), [entity.id_column]
        ).select(
            lit(entity.name).alias("dataset"),
            "row_id",
            col(entity.id_column).alias("key_value"),
            "group_size",
        )
        for entity in rules.SINGLE_KEY_ENTITIES
    )


def dq_fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate assessment type and level keys that cause join fan-out in the facts."""
    tests = materialize(
        read_clean(spark, data_dir, TESTS).select("assessment_type", LEVEL_ID)
    )
    return union_all(
        keys.compute_join_fanout(
            tests, read_clean(spark, data_dir, entity), entity.id_column
        ).select(
            lit(entity.name).alias("dataset"),
            col(entity.id_column).alias("key_value"),
            "group_size",
            col("row_count").alias("result_count"),
            "added_rows",
        )
        for entity in (TEST_DETAILS, GRADING_GROUPS)
    )


def dq_teacher_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teaching assignments whose five-column composite key is incomplete or duplicated."""
    not_null_rules = [rules.not_null(name) for name in ASSIGNMENT_KEY]
    unique_rule = rules.unique(*ASSIGNMENT_KEY)
    return rules.get_failing_rows(
        read_clean(spark, data_dir, TEACHERS), [*not_null_rules, unique_rule]
    ).select(
        "row_id",
        *ASSIGNMENT_KEY,
        "teacher_name",
        rules.violates_any(not_null_rules).alias("incomplete"),
        unique_rule.flag.alias("duplicated"),
    )


def _read_invalid_date_results(spark: SparkSession, data_dir: str) -> DataFrame:
    # Duplicates share a date, so filter before deduplicating to shuffle only the few invalid rows.
    return deduplicate_rows(
        results.find_invalid_dates(read_raw(spark, data_dir, TESTS), REPORTING_DATE)
    )


def dq_assessment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose assessment date is missing, unparseable or in the future."""
    return _read_invalid_date_results(spark, data_dir).select(
        "row_id", "assessment_date", "exam_date", "reason"
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible random sample of each school's results with invalid dates."""
    flagged_df = materialize(
        _read_invalid_date_results(spark, data_dir).select(
            "school_id", "row_id", "assessment_date"
        )
    )
    return results.sample_per_group(
        flagged_df, ["school_id"], SAMPLE_SIZE, SAMPLE_SEED
    ).select(
        "school_id",
        "draw_no",
        col("group_size").alias("flagged_count"),
        "row_id",
        "assessment_date",
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student, teacher, school and test ids in results that have no dimension row."""
    dimensions = {
        dimension.table: (
            read_raw(spark, data_dir, dimension.entity),
            dimension.entity.id_column,
        )
        for dimension in star.RESULT_DIMENSIONS
    }
    return keys.find_foreign_key_violations(
        read_clean(spark, data_dir, TESTS), dimensions
    )


def quality_impact_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how flagged results, which reports still include, affect each school's average."""
    return results.compute_impact_by_school(
        read_clean(spark, data_dir, TESTS),
        read_raw(spark, data_dir, GRADING_GROUPS),
        REPORTING_DATE,
    )
