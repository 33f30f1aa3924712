WITH orphans (dimension, missing_id, row_id) AS (
    SELECT 'dim_student', student_id, row_id FROM results ANTI JOIN students USING (student_id)
    UNION ALL
    SELECT 'dim_teacher', teacher_id, row_id FROM results ANTI JOIN teachers USING (teacher_id)
    UNION ALL
    SELECT 'dim_school', school_id, row_id FROM results ANTI JOIN schools USING (school_id)
    UNION ALL
    SELECT 'dim_test', assessment_type, row_id
    FROM results ANTI JOIN test_details USING (assessment_type)
)
SELECT dimension, missing_id, count(*) AS result_count, min(row_id) AS first_row_id
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
