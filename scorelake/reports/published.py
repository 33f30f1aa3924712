"""Standard reports computed from a lake's published gold tables."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorelake.operators.frames import union_all
from scorelake.reports import standard
from scorelake.session import map_concurrently
from scorelake.storage.lake import Lake
from scorelake.warehouse import star
from scorelake.warehouse.published import read_gold


class Report(NamedTuple):
    """A report definition: query function, label and value columns, and optional dimension."""

    answer: Callable[..., DataFrame]
    label: str
    value: str
    dimension: star.Dimension | None = None


REPORTS = {
    "avg_score_by_school": Report(
        standard.average_by_school, "school_name", "avg_score", star.DIM_SCHOOL
    ),
    "grade_distribution": Report(
        standard.results_by_grading_group, "grading_group", "student_count"
    ),
    "top_students": Report(
        standard.best_students, "student_name", "avg_score", star.DIM_STUDENT
    ),
    "avg_score_by_teacher": Report(
        standard.average_by_teacher,
        "teacher_name",
        "avg_student_score",
        star.DIM_TEACHER,
    ),
    "school_pass_rate": Report(
        standard.pass_rate_by_school,
        "school_name",
        "pass_rate_percent",
        star.DIM_SCHOOL,
    ),
    "test_difficulty": Report(
        standard.difficulty_by_test, "test_name", "avg_score", star.DIM_TEST
    ),
    "monthly_trend": Report(standard.average_by_month, "exam_month", "avg_score"),
}


def run_report(
    lake: Lake, name: str, *school_years: str | None, by: Sequence[str] = ()
) -> DataFrame:
    """Run one of `REPORTS` on the facts for the given school years, or on all facts by default.

    If the lake is partitioned by year, partitions for other years are pruned.
    """
    report = REPORTS[name]
    dimensions = [read_gold(lake, report.dimension.table)] if report.dimension else []
    return report.answer(
        read_gold(lake, star.FACT_TEST_RESULTS, *school_years), *dimensions, by=by
    )


def build_yearly_reports(lake: Lake, *school_years: str | None) -> DataFrame:
    """Return the union of all reports for each given school year, or for every year by default."""

    def build_report(name: str) -> DataFrame:
        return run_report(lake, name, *school_years, by=["school_year"]).withColumns(
            {
                "report": lit(name),
                "label": col(REPORTS[name].label).cast("string"),
                "report_value": col(REPORTS[name].value).cast("double"),
            }
        )

    return union_all(map_concurrently(lake.spark, build_report, REPORTS)).select(
        "school_year", "report", "label", "student_id", "report_value", "score_stddev"
    )
