"""Data-quality rules. Rules flag violating rows and never remove them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from scorelake.functions.dates import parse_day_first
from scorelake.functions.names import column
from scorelake.model import (
    ASSIGNMENT_KEY,
    GRADING_GROUPS,
    LEVEL_ID,
    SCHOOLS,
    STUDENTS,
    TEACHERS,
    TEST_DETAILS,
    TESTS,
)
from scorelake.operators.frames import any_of, with_column_evaluated_once
from scorelake.operators.joins import lookup
from scorelake.quality.bands import band_problem, level_bands
from scorelake.quality.keys import find_duplicate_keys

FAILED_RULES = "broken_rules"
LINKED = "linked"

# The entities that should have one row per id. Teachers have one per assignment.
SINGLE_KEY_ENTITIES = (STUDENTS, SCHOOLS, TEST_DETAILS, GRADING_GROUPS)


@dataclass(frozen=True)
class Rule:
    """A condition that every row should meet.

    Attributes:
        rule_type: the constraint being checked, such as ``not_null``.
        check_type: the category that the rule is reported under, such as ``completeness``.
        columns: the required input columns.
        broken: true for rows that violate the rule; null is treated as false.
        prepare: adds the helper columns that ``broken`` uses, without adding or removing rows.
    """

    rule_type: str
    check_type: str
    columns: tuple[str, ...]
    broken: Column
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The rule's field name in the ``broken_rules`` struct."""
        return "__".join((self.rule_type, *self.columns))

    @property
    def flag(self) -> Column:
        """Whether a row in the output of `flag_rule_violations` violates this rule."""
        return col(FAILED_RULES)[self.name]


def not_null(name: str) -> Rule:
    """Require the column to be non-null."""
    return Rule("not_null", "completeness", (name,), column(name).isNull())


def unique(*names: str) -> Rule:
    """Require the combination of these columns to be unique, treating nulls as equal."""
    count_column = "__".join(("_rows_with", *names))

    def add_duplicate_count(df: DataFrame) -> DataFrame:
        duplicate_keys = find_duplicate_keys(df, names).withColumnRenamed(
            "group_size", count_column
        )
        return lookup(df, duplicate_keys, names, match_nulls=True)

    rule_type = "unique" if len(names) == 1 else "compound_unique"
    return Rule(
        rule_type,
        "uniqueness",
        names,
        column(count_column).isNotNull(),
        add_duplicate_count,
    )


def primary_key_rules(name: str) -> list[Rule]:
    """Return the not-null and uniqueness rules for a primary key column."""
    return [not_null(name), unique(name)]


def foreign_key_populated(name: str) -> Rule:
    """Flag null foreign keys. Unlike `not_null`, this rule is informational."""
    return Rule(LINKED, "coverage", (name,), column(name).isNull())


def foreign_key(name: str, dimension: DataFrame) -> Rule:
    """Require non-null values to exist in the dimension's column of the same name."""
    match_column = f"_is_listed__{name}"
    dimension_keys = dimension.select(
        column(name), lit(True).alias(match_column)
    ).distinct()
    is_orphan = column(name).isNotNull() & column(match_column).isNull()
    return Rule(
        "foreign_key",
        "integrity",
        (name,),
        is_orphan,
        lambda df: lookup(df, dimension_keys, [name]),
    )


def _date_rule(
    rule_type: str, name: str, is_violation: Callable[[Column], Column]
) -> Rule:
    parsed_column = f"_parsed__{name}"

    def add_parsed_date(df: DataFrame) -> DataFrame:
        if parsed_column in df.columns:
            return df
        if dict(df.dtypes)[name].startswith(("date", "timestamp")):
            return df.withColumn(parsed_column, column(name).cast("date"))
        return with_column_evaluated_once(
            df, parsed_column, parse_day_first(column(name))
        )

    return Rule(
        rule_type,
        "date_validity",
        (name,),
        is_violation(column(parsed_column)),
        add_parsed_date,
    )


def valid_date(name: str) -> Rule:
    """Require the column to hold a date or a parseable day-first date string."""
    return _date_rule("valid_date", name, lambda parsed_date: parsed_date.isNull())


def not_future(name: str, as_of: date) -> Rule:
    """Require the date to be on or before ``as_of``. Null and unparseable dates pass."""
    return _date_rule("not_future", name, lambda parsed_date: parsed_date > as_of)


def within_band(score_column: str, grading_groups: DataFrame) -> Rule:
    """Require a non-null score within the band of the awarded level."""
    bands = level_bands(grading_groups).select(
        LEVEL_ID, struct("score_min", "score_max").alias("_band")
    )
    violation = band_problem(
        column(score_column), col("_band.score_min"), col("_band.score_max")
    )
    return Rule(
        "within_band",
        "score_range",
        (score_column, LEVEL_ID),
        violation.isNotNull(),
        lambda df: lookup(df.drop("_band"), bands, [LEVEL_ID]),
    )


def build_silver_rules(as_of: date) -> dict[str, list[Rule]]:
    """Return the standard rules for each silver dataset."""
    rules = {
        entity.name: primary_key_rules(entity.id_column)
        for entity in SINGLE_KEY_ENTITIES
    }
    rules[TEACHERS.name] = [*map(not_null, ASSIGNMENT_KEY), unique(*ASSIGNMENT_KEY)]
    rules[TESTS.name] = [
        valid_date("assessment_date"),
        not_future("assessment_date", as_of),
    ]
    return rules


def build_silver_expectations() -> dict[str, list[Rule]]:
    """Return the key and completeness expectations used to validate each silver dataset."""
    return {
        **{
            entity.name: primary_key_rules(entity.id_column)
            for entity in SINGLE_KEY_ENTITIES
        },
        TEACHERS.name: [unique(*ASSIGNMENT_KEY)],
        TESTS.name: [not_null("assessment_date")],
    }


def flag_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``broken_rules`` struct, with one boolean per rule, in a single query plan."""
    prepared_df = df
    for rule in rules:
        prepared_df = rule.prepare(prepared_df) if rule.prepare else prepared_df
    flags = struct(
        *(coalesce(rule.broken, lit(False)).alias(rule.name) for rule in rules)
    )
    return prepared_df.select(*map(column, df.columns), flags.alias(FAILED_RULES))


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row in the output of `flag_rule_violations` violates any of these rules."""
    return any_of(rule.flag for rule in rules)


def get_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, once each, with their ``broken_rules``."""
    return flag_rule_violations(df, rules).filter(violates_any(rules))
