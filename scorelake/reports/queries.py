"""Reports that run directly on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.cleaning import read_clean
from scorelake.model import (
    GRADING_GROUPS,
    REPORTING_DATE,
    REPORTING_YEAR,
    SCHOOLS,
    STUDENTS,
    TEACHERS,
    TEST_DETAILS,
    TESTS,
)
from scorelake.reports import estimates, schools, standard, students, teachers
from scorelake.sources.tables import read_raw
from scorelake.warehouse.adhoc import read_counted_facts
from scorelake.warehouse.results import with_exam_date


def avg_score_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score per school, highest first."""
    facts = read_counted_facts(spark, data_dir)
    return standard.average_by_school(facts, read_clean(spark, data_dir, SCHOOLS))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results in each grading group."""
    return standard.results_by_grading_group(
        read_counted_facts(spark, data_dir, "grading_group")
    )


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students by average score."""
    facts = read_counted_facts(spark, data_dir)
    return standard.best_students(facts, read_clean(spark, data_dir, STUDENTS))


def avg_score_by_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average student score per teacher, highest first."""
    facts = read_counted_facts(spark, data_dir)
    return standard.average_by_teacher(facts, read_clean(spark, data_dir, TEACHERS))


def school_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of passing results per school, highest first."""
    facts = read_counted_facts(spark, data_dir)
    return standard.pass_rate_by_school(facts, read_clean(spark, data_dir, SCHOOLS))


def test_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of scores per test, hardest first."""
    facts = read_counted_facts(spark, data_dir, "test_id")
    return standard.difficulty_by_test(facts, read_clean(spark, data_dir, TEST_DETAILS))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score per exam month, oldest first."""
    return standard.average_by_month(
        with_exam_date(read_counted_facts(spark, data_dir))
    )


def school_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's yearly counts, average, median, pass rate, rank and previous average."""
    return schools.build_yearly_scorecards(read_clean(spark, data_dir, TESTS))


def municipality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results to school, municipality and grand total levels."""
    results = read_clean(spark, data_dir, TESTS)
    return schools.roll_up_municipalities(results, read_raw(spark, data_dir, SCHOOLS))


def top_students_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students per school and school year."""
    results = read_clean(spark, data_dir, TESTS)
    return schools.get_top_students_per_school(
        results, read_raw(spark, data_dir, STUDENTS)
    )


def test_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assessed and never-assessed students on each school's roster."""
    student_records = read_raw(spark, data_dir, STUDENTS)
    return schools.compute_participation(
        student_records, read_raw(spark, data_dir, TESTS), REPORTING_YEAR
    )


def teacher_course_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results per teacher and course, counting each result once."""
    return teachers.aggregate_course_results(
        read_clean(spark, data_dir, TESTS),
        read_raw(spark, data_dir, TEACHERS),
        read_raw(spark, data_dir, TEST_DETAILS),
    )


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's first and latest score, gain and failure streaks per course."""
    results = read_clean(spark, data_dir, TESTS)
    return students.compute_course_progress(
        results, read_raw(spark, data_dir, TEST_DETAILS), REPORTING_DATE
    )


def grading_group_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grading group transitions between students' consecutive assessments in a course."""
    return students.count_group_transitions(
        read_clean(spark, data_dir, TESTS),
        read_raw(spark, data_dir, TEST_DETAILS),
        read_raw(spark, data_dir, GRADING_GROUPS),
        REPORTING_DATE,
    )


def student_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each result within its cohort (same assessment and school year)."""
    return students.compute_cohort_norms(read_clean(spark, data_dir, TESTS))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per assessment type and overall."""
    return estimates.estimate_score_percentiles(read_clean(spark, data_dir, TESTS))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students assessed per school, per school year and overall."""
    return estimates.estimate_distinct_students(read_raw(spark, data_dir, TESTS))
