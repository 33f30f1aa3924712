"""Star schema tables built directly from the source tables, without a lake."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.cleaning import read_clean
from scorelake.model import GRADING_GROUPS, TEST_DETAILS, TESTS
from scorelake.session import map_concurrently, run_concurrently
from scorelake.storage.scratch import materialize
from scorelake.warehouse import star


def read_counted_facts(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Apply `star.build_counted_facts` to the cleaned source tables."""
    entities = (TESTS, TEST_DETAILS, GRADING_GROUPS)
    return star.build_counted_facts(
        *(read_clean(spark, data_dir, entity) for entity in entities), extra_cols
    )


def read_dimension(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    """Build one dimension from its cleaned source table."""
    return dimension.build(materialize(read_clean(spark, data_dir, dimension.entity)))


def read_fact_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize and return the cleaned results, test details and grading group dimension."""
    return run_concurrently(
        spark,
        lambda: materialize(read_clean(spark, data_dir, TESTS)),
        lambda: materialize(read_clean(spark, data_dir, TEST_DETAILS)),
        lambda: materialize(read_dimension(spark, data_dir, star.DIM_GRADING_GROUP)),
    )


def read_reporting_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build ``fact_test_results`` and its dimensions from the source tables, keyed by table name."""

    def build_test_tables() -> dict[str, DataFrame]:
        tests, details, dim_grading_group = read_fact_inputs(spark, data_dir)
        facts, dim_test = run_concurrently(
            spark,
            lambda: star.build_fact_tests(tests, details, dim_grading_group),
            lambda: materialize(star.DIM_TEST.build(details)),
        )
        table_names = star.FACT_TESTS, star.DIM_TEST.table, star.DIM_GRADING_GROUP.table
        return dict(zip(table_names, (facts, dim_test, dim_grading_group), strict=True))

    def materialize_dimension(dimension: star.Dimension) -> tuple[str, DataFrame]:
        return dimension.table, materialize(read_dimension(spark, data_dir, dimension))

    remaining_dims = (star.DIM_STUDENT, star.DIM_TEACHER, star.DIM_SCHOOL)
    tables, remaining_tables = run_concurrently(
        spark,
        build_test_tables,
        lambda: map_concurrently(spark, materialize_dimension, remaining_dims),
    )
    tables.update(remaining_tables)
    facts = star.build_fact_test_results(tables.pop(star.FACT_TESTS), tables)
    return {**tables, star.FACT_TEST_RESULTS: facts}
