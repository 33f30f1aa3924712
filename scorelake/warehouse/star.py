"""Build dimension and fact tables from silver entities.

Surrogate keys run from 1 to N in source order, so they are deterministic for the same input.
The builders read their inputs more than once, so pass materialized DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct

from scorelake.functions.dates import parse_day_first
from scorelake.functions.names import column
from scorelake.model import (
    GRADING_GROUPS,
    LEVEL_ID,
    SCHOOLS,
    STUDENTS,
    TEACHERS,
    TEST_DETAILS,
    TESTS,
    Entity,
)
from scorelake.operators.cleanse import (
    OnMissing,
    data_columns,
    has_columns,
    position_columns,
)
from scorelake.operators.joins import (
    LEFT_SUFFIX,
    RIGHT_SUFFIX,
    estimate_broadcast_size,
    left_join_with_suffixes,
    lookup,
)
from scorelake.operators.ordering import with_row_number

FACT_TESTS = "fact_tests"
FACT_TEST_RESULTS = "fact_test_results"

# Number of facts that a row represents when identical facts are collapsed into one row.
FACT_COUNT = "fact_count"
DETAIL_POSITION = "detail_position"

# Broadcast dimension key lookups up to this size to avoid shuffling the fact table.
MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its source entity, surrogate key and natural key."""

    table: str
    entity: Entity
    key: str
    natural_id: str

    def build(self, silver_df: DataFrame) -> DataFrame:
        """Assign a surrogate key to every silver row, including rows that share a natural key."""
        return with_row_number(silver_df, position_columns(silver_df), self.key)


DIM_STUDENT = Dimension("dim_student", STUDENTS, "student_key", "student_id")
DIM_TEACHER = Dimension("dim_teacher", TEACHERS, "teacher_key", "teacher_id")
DIM_SCHOOL = Dimension("dim_school", SCHOOLS, "school_key", "school_id")
DIM_GRADING_GROUP = Dimension(
    "dim_grading_group", GRADING_GROUPS, "grading_group_key", LEVEL_ID
)
DIM_TEST = Dimension("dim_test", TEST_DETAILS, "test_key", "test_id")

# The dimensions that fact_test_results references by foreign key.
RESULT_DIMENSIONS = (DIM_STUDENT, DIM_TEACHER, DIM_SCHOOL, DIM_TEST)
SURROGATE_KEYS = (
    "fact_test_key",
    DIM_GRADING_GROUP.key,
    *(dim.key for dim in RESULT_DIMENSIONS),
)


def require_join_columns(
    tests: DataFrame, test_details: DataFrame, grading_groups: DataFrame
) -> None:
    """Raise an error listing the available columns if a required join key is missing."""
    has_columns(grading_groups, [LEVEL_ID], OnMissing.FAIL, GRADING_GROUPS.name)
    has_columns(test_details, ["assessment_type"], OnMissing.FAIL, TEST_DETAILS.name)
    level_cols = [] if LEVEL_ID in test_details.columns else [LEVEL_ID]
    has_columns(tests, ["assessment_type", *level_cols], OnMissing.FAIL, TESTS.name)


def build_fact_tests(
    tests: DataFrame, test_details: DataFrame, dim_grading_group: DataFrame
) -> DataFrame:
    """Return all results with their test details, grading group key and a surrogate key.

    Both joins are left joins and fan out on duplicate assessment types or levels. Each fact keeps
    the source position of its result, and that of its test details in `DETAIL_POSITION`.
    """
    require_join_columns(tests, test_details, dim_grading_group)
    sort_cols = position_columns(tests)
    sort_col_copies = {}
    if sort_cols == data_columns(tests):
        # Sort on copies: unlike lineage columns, these are renamed if a detail column collides.
        sort_col_copies = {
            f"_position_{i}": column(name) for i, name in enumerate(sort_cols)
        }
    return with_row_number(
        tests.withColumns(sort_col_copies),
        list(sort_col_copies) or sort_cols,
        "fact_test_key",
        expand=lambda results: join_details_and_grading_groups(
            results, test_details, dim_grading_group
        ),
        then_by=[DETAIL_POSITION, DIM_GRADING_GROUP.key],
    ).drop(*sort_col_copies)


def build_filtered_facts(
    tests: DataFrame,
    test_details: DataFrame,
    dim_grading_group: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a small subset of `build_fact_tests`, selected by ``filter_fn`` on result columns.

    All facts must be numbered, but that shuffles only their positions and the columns that
    ``filter_fn`` reads. The remaining columns are joined only to the filtered facts.
    """
    tests = tests.withColumn("_result", struct(*map(column, position_columns(tests))))
    join_keys = ["_result", DETAIL_POSITION, DIM_GRADING_GROUP.key]
    numbered_facts = filter_fn(build_fact_tests(tests, test_details, dim_grading_group))
    filtered_facts = join_details_and_grading_groups(
        filter_fn(tests), test_details, dim_grading_group
    )
    key_lookup = numbered_facts.select(*join_keys, "fact_test_key")
    return lookup(
        filtered_facts, key_lookup, join_keys, "inner", match_nulls=True
    ).drop("_result")


def join_details_and_grading_groups(
    results: DataFrame, test_details: DataFrame, dim_grading_group: DataFrame
) -> DataFrame:
    """Left join test details and grading group keys to results, without assigning fact keys."""
    details = test_details.select(
        *map(column, data_columns(test_details)),
        struct(*map(column, position_columns(test_details))).alias(DETAIL_POSITION),
    )
    facts = left_join_with_suffixes(results, details, "assessment_type")
    level_col = _resolve_joined_column(facts, LEVEL_ID, LEFT_SUFFIX)
    key_lookup = dim_grading_group.select(
        col(LEVEL_ID).alias(level_col), DIM_GRADING_GROUP.key
    )
    return lookup(facts, key_lookup, [level_col])


def rename_for_reporting(fact_tests: DataFrame) -> DataFrame:
    """Select and rename the columns of `build_fact_tests` that reports use."""

    def get_result_column(name: str) -> Column:
        return column(_resolve_joined_column(fact_tests, name, LEFT_SUFFIX))

    return fact_tests.select(
        col("fact_test_key").alias("test_result_key"),
        parse_day_first(get_result_column("assessment_date")).alias("exam_date"),
        get_result_column("standard_score").alias("score"),
        *(
            get_result_column(name).alias(name)
            for name in ("student_id", "teacher_id", "school_id")
        ),
        column(_resolve_joined_column(fact_tests, "test_id", RIGHT_SUFFIX)).alias(
            "test_id"
        ),
        *(get_result_column(name).alias(name) for name in ("school_year", LEVEL_ID)),
        DIM_GRADING_GROUP.key,
    )


def build_fact_test_results(
    fact_tests: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the reporting fact table with four foreign keys. ``dimensions`` is keyed by table name.

    A duplicate natural key resolves to its smallest surrogate key, so the joins do not fan out.

    The smallest dimensions are joined first. If a query selects only surrogate keys, the natural
    keys of those dimensions are pruned before a large dimension forces a shuffle of the facts.
    """
    grading_groups = dimensions[DIM_GRADING_GROUP.table].select(
        DIM_GRADING_GROUP.key, "grading_group"
    )
    facts = lookup(
        rename_for_reporting(fact_tests), grading_groups, [DIM_GRADING_GROUP.key]
    )
    fact_key, *attributes = facts.drop(DIM_GRADING_GROUP.key).columns
    key_lookups = {
        d.natural_id: _get_min_surrogate_keys(dimensions[d.table], d)
        for d in RESULT_DIMENSIONS
    }
    sizes = {
        join_key: estimate_broadcast_size(df, [join_key])
        for join_key, df in key_lookups.items()
    }
    for join_key in sorted(sizes, key=sizes.get):
        key_lookup = key_lookups[join_key]
        can_broadcast = sizes[join_key] <= MAX_BROADCAST_BYTES
        facts = lookup(
            facts, broadcast(key_lookup) if can_broadcast else key_lookup, [join_key]
        )
    return facts.select(
        fact_key, *(dimension.key for dimension in RESULT_DIMENSIONS), *attributes
    )


def _get_min_surrogate_keys(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the smallest surrogate key for each natural key."""
    return rows.groupBy(dimension.natural_id).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def build_counted_facts(
    tests: DataFrame,
    test_details: DataFrame,
    grading_groups: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return weighted facts for aggregation, avoiding join fan-out and row numbering.

    A result that matches two details and two bands is one row with ``fact_count`` 4. Only
    ``extra_cols`` are kept from the lookup tables, and only their values can split that row.
    """
    facts = tests.withColumnRenamed("standard_score", "score").withColumn(
        FACT_COUNT, lit(1)
    )
    for lookup_df, join_key in (
        (test_details, "assessment_type"),
        (grading_groups, LEVEL_ID),
    ):
        match_counts = lookup_df.groupBy(
            join_key, *(name for name in extra_cols if name in lookup_df.columns)
        ).agg(count("*").alias("_matches"))
        fact_count = col(FACT_COUNT) * coalesce("_matches", lit(1))
        facts = (
            lookup(facts, match_counts, [join_key])
            .withColumn(FACT_COUNT, fact_count)
            .drop("_matches")
        )
    return facts


def with_fact_count(facts: DataFrame) -> DataFrame:
    """Add a ``fact_count`` of 1 if the column is missing, to match `build_counted_facts` output."""
    return (
        facts if FACT_COUNT in facts.columns else facts.withColumn(FACT_COUNT, lit(1))
    )


def _resolve_joined_column(facts: DataFrame, name: str, suffix: str) -> str:
    """Return a column's name after a join, including its suffix if there was a name collision."""
    return name if name in facts.columns else name + suffix
