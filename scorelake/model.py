"""Schemas of the six entities that schools deliver, and domain constants."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

PASS_MARK = 55.0
MIN_SCORE = 0.0
MAX_SCORE = 100.0

# Default as-of date for ad-hoc checks: the last day of the 2024/25 reporting period.
REPORTING_DATE = date(2025, 8, 31)
REPORTING_YEAR = "2024/25"

LEVEL_ID = "assessment_level_id"

# Maps a header that is often misspelt in source files to its canonical column name.
HEADER_ALIASES = {"assessement_level_id": LEVEL_ID}

# Composite key of a teaching assignment.
ASSIGNMENT_KEY = ("teacher_id", "school_id", "school_year", "course_name", "course_no")


@dataclass(frozen=True)
class Entity:
    """The schema and ingestion metadata of a source entity.

    Attributes:
        name: the name of its silver dataset.
        id_column: the required ID column; rows without a value are rejected. None for results.
        sheet_names: the trimmed, lower-case names of its source sheets.
        columns: the declared data columns and their types. Source files may have extra columns.
    """

    name: str
    id_column: str | None
    sheet_names: tuple[str, ...]
    columns: Mapping[str, str]


STUDENTS = Entity(
    name="students",
    id_column="student_id",
    sheet_names=("student", "students"),
    columns={
        "student_id": "string",
        "student_name": "string",
        "school_id": "string",
        "birth_year": "int",
    },
)
TEACHERS = Entity(
    name="teachers",
    id_column="teacher_id",
    sheet_names=("teacher", "teachers"),
    columns={
        "teacher_id": "string",
        "teacher_name": "string",
        "school_id": "string",
        "school_year": "string",
        "course_name": "string",
        "course_no": "string",
    },
)
SCHOOLS = Entity(
    name="schools",
    id_column="school_id",
    sheet_names=("school", "schools"),
    columns={"school_id": "string", "school_name": "string", "municipality": "string"},
)
TESTS = Entity(
    name="tests",
    id_column=None,
    sheet_names=("test", "tests"),
    columns={
        "student_id": "string",
        "teacher_id": "string",
        "school_id": "string",
        "school_year": "string",
        "assessment_type": "string",
        LEVEL_ID: "string",
        "assessment_date": "string",
        "standard_score": "double",
        "note": "string",
    },
)
TEST_DETAILS = Entity(
    name="test_details",
    id_column="assessment_type",
    sheet_names=("test details", "test_details"),
    columns={
        "assessment_type": "string",
        "test_id": "string",
        "test_name": "string",
        "course_name": "string",
        "note": "string",
    },
)
GRADING_GROUPS = Entity(
    name="grading_groups",
    id_column=LEVEL_ID,
    sheet_names=("grading group", "grading groups", "grading_groups"),
    columns={
        LEVEL_ID: "string",
        "grading_group": "string",
        "score_min": "double",
        "score_max": "double",
    },
)

ENTITIES = (STUDENTS, TEACHERS, SCHOOLS, TESTS, TEST_DETAILS, GRADING_GROUPS)
