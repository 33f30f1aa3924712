WITH frequencies AS (
    SELECT column_name, value, count(*) AS frequency
    FROM raw_tests UNPIVOT (value FOR column_name IN (
        student_id, teacher_id, school_id, school_year, assessment_type, assessment_level_id,
        assessment_date, note))
    GROUP BY ALL
),
names AS (
    SELECT unnest(['student_id', 'teacher_id', 'school_id', 'school_year', 'assessment_type',
                   'assessment_level_id', 'assessment_date', 'note']) AS column_name,
           (SELECT count(*) FROM raw_tests) AS row_count
)
SELECT column_name, row_count, row_count - coalesce(sum(frequency), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(sum(frequency) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT
           AS padded_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, row_count
UNION ALL
SELECT 'standard_score', count(*), count(*) - count(standard_score), count(DISTINCT standard_score),
       NULL, NULL, NULL, NULL
FROM delivered_tests
