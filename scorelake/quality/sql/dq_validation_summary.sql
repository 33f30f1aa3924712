WITH counts (dataset, expectation, column_name, element_count, unexpected_count) AS (
    SELECT dataset, 'not_null', key_column, count(row_id), count(row_id) - count(key_value)
    FROM keyed_datasets LEFT JOIN keyed_rows USING (dataset) GROUP BY ALL
    UNION ALL
    SELECT dataset, 'unique', key_column, count(row_id), count(*) FILTER (group_size > 1)
    FROM keyed_datasets LEFT JOIN keyed_rows USING (dataset) GROUP BY ALL
    UNION ALL
    SELECT 'tests', 'not_null', 'assessment_date', count(*), count(*) - count(assessment_date)
    FROM results
    UNION ALL
    SELECT 'teachers', 'compound_unique', 'teacher_id,school_id,school_year,course_name,course_no',
           count(*), count(*) FILTER (duplicated)
    FROM checked_teachers
)
SELECT *, 100 * unexpected_count / nullif(element_count, 0) AS unexpected_percent,
       unexpected_count = 0 AS success
FROM counts
