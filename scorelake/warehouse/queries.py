"""Queries that build the star schema tables from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators.cleanse import LINEAGE_COLUMNS
from scorelake.storage.lake import Lake
from scorelake.warehouse import declared, star
from scorelake.warehouse.adhoc import (
    read_dimension,
    read_fact_inputs,
    read_reporting_star,
)


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct student records with sequential surrogate keys."""
    return read_dimension(spark, data_dir, star.DIM_STUDENT).drop(*LINEAGE_COLUMNS)


def dim_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct teaching assignments with sequential surrogate keys."""
    return read_dimension(spark, data_dir, star.DIM_TEACHER).drop(*LINEAGE_COLUMNS)


def dim_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct school records with sequential surrogate keys."""
    return read_dimension(spark, data_dir, star.DIM_SCHOOL).drop(*LINEAGE_COLUMNS)


def dim_grading_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct level and score band records with sequential surrogate keys."""
    return read_dimension(spark, data_dir, star.DIM_GRADING_GROUP).drop(
        *LINEAGE_COLUMNS
    )


def dim_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct test detail records with sequential surrogate keys."""
    return read_dimension(spark, data_dir, star.DIM_TEST).drop(*LINEAGE_COLUMNS)


def fact_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results with their test details, grading group key and a surrogate key."""
    facts = star.build_fact_tests(*read_fact_inputs(spark, data_dir))
    return facts.drop(*LINEAGE_COLUMNS, star.DETAIL_POSITION)


def fact_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting fact table with four dimension keys, the exam date and the score."""
    return read_reporting_star(spark, data_dir)[star.FACT_TEST_RESULTS].drop(
        "school_year"
    )


def declared_tables_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create and load the declared tables, then return their column metadata and counts.

    Table creation runs again after the load, as it does at the start of every later job.
    """
    lake = lake or Lake.scratch(spark)
    declared.create_declared_tables(lake)
    tables = read_reporting_star(spark, data_dir)
    declared.load_declared_tables(
        lake, {name: tables[name] for name in declared.DECLARED_TABLES}
    )
    declared.create_declared_tables(lake)
    return declared.describe_declared_tables(lake)
