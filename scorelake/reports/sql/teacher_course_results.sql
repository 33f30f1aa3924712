WITH taught AS (
    SELECT teacher_id, school_id, school_year, course_name,
           count(DISTINCT course_no) AS section_count
    FROM teachers
    WHERE (school_id || school_year || course_name) IS NOT NULL
    GROUP BY ALL
)
SELECT taught.*, count(row_id) AS result_count, count(DISTINCT student_id) AS student_count,
       avg(standard_score) AS avg_score,
       100 * count(*) FILTER (standard_score >= 55) / nullif(count(row_id), 0) AS pass_rate_percent
FROM taught
LEFT JOIN (SELECT * FROM results JOIN courses USING (assessment_type))
    USING (teacher_id, school_id, school_year, course_name)
GROUP BY ALL
