WITH null_ids (entity, column_name, violation_count) AS (
    SELECT 'students', 'student_id', count(*) FROM raw_students WHERE student_id IS NULL
    UNION ALL SELECT 'teachers', 'teacher_id', count(*) FROM raw_teachers WHERE teacher_id IS NULL
    UNION ALL SELECT 'schools', 'school_id', count(*) FROM raw_schools WHERE school_id IS NULL
    UNION ALL SELECT 'test_details', 'assessment_type', count(*)
              FROM raw_test_details WHERE assessment_type IS NULL
    UNION ALL SELECT 'grading_groups', 'assessment_level_id', count(*)
              FROM raw_grading_groups WHERE assessment_level_id IS NULL
),
broken_rules (entity, rule_type, column_name, violation_count) AS (
    SELECT dataset, 'unique', key_column, count(*) FILTER (group_size > 1)
    FROM keyed_datasets LEFT JOIN keyed_rows USING (dataset) GROUP BY ALL
    UNION ALL SELECT 'teachers', 'not_null', 'teacher_id', count(*) - count(teacher_id)
              FROM teachers
    UNION ALL SELECT 'teachers', 'not_null', 'school_id', count(*) - count(school_id) FROM teachers
    UNION ALL SELECT 'teachers', 'not_null', 'school_year', count(*) - count(school_year)
              FROM teachers
    UNION ALL SELECT 'teachers', 'not_null', 'course_name', count(*) - count(course_name)
              FROM teachers
    UNION ALL SELECT 'teachers', 'not_null', 'course_no', count(*) - count(course_no) FROM teachers
    UNION ALL SELECT 'teachers', 'compound_unique',
                     'teacher_id,school_id,school_year,course_name,course_no', count(*)
              FROM checked_teachers WHERE duplicated
    UNION ALL SELECT 'tests', 'valid_date', 'assessment_date', count(*) - count(exam_date)
              FROM badly_dated
    UNION ALL SELECT 'tests', 'not_future', 'assessment_date', count(exam_date) FROM badly_dated
)
SELECT 'run-1' AS run_id, 'data_quality' AS stage, * FROM broken_rules
UNION ALL
SELECT 'run-1', 'silver_transform', entity, 'not_null', column_name, violation_count FROM null_ids
