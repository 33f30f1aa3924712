"""Reports on course results by teacher."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct

from scorelake.operators.frames import all_not_null
from scorelake.warehouse.results import pass_rate, with_course

_TEACHER_COURSE_KEY = ["teacher_id", "school_id", "school_year", "course_name"]


def aggregate_course_results(
    results: DataFrame, teachers: DataFrame, test_details: DataFrame
) -> DataFrame:
    """Return section, result and student counts, average score and pass rate per taught course.

    Both sides are aggregated to one row per join key before the join, so a result counts once
    regardless of how many sections its teacher has.
    """
    section_counts = (
        teachers.filter(all_not_null(*_TEACHER_COURSE_KEY))
        .groupBy(*_TEACHER_COURSE_KEY)
        .agg(count_distinct("course_no").alias("section_count"))
    )
    result_stats = (
        with_course(results, test_details)
        .groupBy(*_TEACHER_COURSE_KEY)
        .agg(
            count("*").alias("result_count"),
            count_distinct("student_id").alias("student_count"),
            avg("standard_score").alias("avg_score"),
            pass_rate().alias("pass_rate_percent"),
        )
    )
    course_stats = section_counts.join(result_stats, _TEACHER_COURSE_KEY, "left")
    return course_stats.fillna(0, ["result_count", "student_count"])
