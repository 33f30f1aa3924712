-- Freshly built tables break no key. Only facts with a null or unknown id lack a foreign key.
WITH primary_keys (dataset, column_name, element_count) AS (
    SELECT 'dim_student', 'student_key', count(*) FROM students
    UNION ALL SELECT 'dim_teacher', 'teacher_key', count(*) FROM teachers
    UNION ALL SELECT 'dim_school', 'school_key', count(*) FROM schools
    UNION ALL SELECT 'dim_test', 'test_key', count(*) FROM test_details
    UNION ALL SELECT 'fact_test_results', 'test_result_key', count(*) FROM facts
),
foreign_keys (column_name, element_count, linked_count) AS (
    SELECT 'student_key', count(*), count(student_key) FROM reporting_facts
    UNION ALL SELECT 'teacher_key', count(*), count(teacher_key) FROM reporting_facts
    UNION ALL SELECT 'school_key', count(*), count(school_key) FROM reporting_facts
    UNION ALL SELECT 'test_key', count(*), count(test_key) FROM reporting_facts
),
counts (dataset, expectation, column_name, element_count, unexpected_count) AS (
    SELECT dataset, unnest(['not_null', 'unique']), column_name, element_count, 0 FROM primary_keys
    UNION ALL
    SELECT 'fact_test_results', unnest(['linked', 'foreign_key']), column_name, element_count,
           unnest([element_count - linked_count, 0])
    FROM foreign_keys
)
SELECT *, 100 * unexpected_count / nullif(element_count, 0) AS unexpected_percent,
       unexpected_count = 0 OR expectation = 'linked' AS success
FROM counts
