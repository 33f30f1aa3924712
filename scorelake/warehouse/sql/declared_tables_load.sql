WITH declared (table_name, names) AS (
    VALUES ('dim_student', ['student_key', 'student_id', 'student_name']),
           ('dim_teacher', ['teacher_key', 'teacher_id', 'teacher_name']),
           ('dim_school', ['school_key', 'school_id', 'school_name', 'municipality']),
           ('fact_test_results', ['test_result_key', 'student_key', 'teacher_key', 'school_key',
                                  'test_key', 'exam_date', 'score'])
),
loaded (table_name, texts) AS (
    SELECT 'dim_student', [student_key::TEXT, student_id, student_name] FROM students
    UNION ALL SELECT 'dim_teacher', [teacher_key::TEXT, teacher_id, teacher_name] FROM teachers
    UNION ALL SELECT 'dim_school', [school_key::TEXT, school_id, school_name, municipality]
              FROM schools
    UNION ALL SELECT 'fact_test_results',
                     [test_result_key::TEXT, student_key::TEXT, teacher_key::TEXT, school_key::TEXT,
                      test_key::TEXT, exam_date::TEXT, (score + 0.0)::TEXT]
              FROM reporting_facts
)
SELECT table_name, column_name, column_no,
       CASE WHEN column_name LIKE '%key' THEN 'bigint' WHEN column_name = 'exam_date' THEN 'date'
            WHEN column_name = 'score' THEN 'double' ELSE 'string' END AS data_type,
       count(texts) AS row_count, count(texts[column_no]) AS filled_count,
       count(DISTINCT texts[column_no]) AS distinct_count
FROM (SELECT table_name, unnest(names) AS column_name,
             generate_subscripts(names, 1)::INT AS column_no
      FROM declared)
LEFT JOIN loaded USING (table_name)
GROUP BY ALL
