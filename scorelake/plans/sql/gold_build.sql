SELECT 'fact_tests' AS table_name, fact_test_key AS surrogate_key, row_id,
       grading_group_key AS matched_group_key
FROM facts
UNION ALL SELECT 'dim_student', student_key, row_id, NULL FROM students
UNION ALL SELECT 'dim_teacher', teacher_key, row_id, NULL FROM teachers
UNION ALL SELECT 'dim_school', school_key, row_id, NULL FROM schools
UNION ALL SELECT 'dim_grading_group', grading_group_key, row_id, NULL FROM grading_groups
