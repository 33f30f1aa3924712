WITH counts (entity, record_count, valid_count, row_count) AS (
    SELECT 'students', count(*), count(student_id), (SELECT count(*) FROM students)
    FROM raw_students
    UNION ALL
    SELECT 'teachers', count(*), count(teacher_id), (SELECT count(*) FROM teachers)
    FROM raw_teachers
    UNION ALL
    SELECT 'schools', count(*), count(school_id), (SELECT count(*) FROM schools) FROM raw_schools
    UNION ALL
    SELECT 'tests', count(*), count(*), (SELECT count(*) FROM results) FROM raw_tests
    UNION ALL
    SELECT 'test_details', count(*), count(assessment_type), (SELECT count(*) FROM test_details)
    FROM raw_test_details
    UNION ALL
    SELECT 'grading_groups', count(*), count(assessment_level_id),
           (SELECT count(*) FROM grading_groups)
    FROM raw_grading_groups
)
SELECT 'run-1' AS run_id, 'silver_transform' AS stage, entity, record_count, valid_count,
       record_count - valid_count AS invalid_count, valid_count - row_count AS duplicate_count,
       row_count
FROM counts
