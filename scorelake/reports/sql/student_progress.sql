WITH tracks AS (
    SELECT student_id, course_name, count(*) AS result_count,
           min(exam_date) AS first_date,
           first(standard_score ORDER BY exam_date, row_id) AS first_score,
           max(exam_date) AS last_date,
           last(standard_score ORDER BY exam_date, row_id) AS last_score,
           string_split(string_agg(if(standard_score < 55, 'f', 'p'), ''
                                   ORDER BY exam_date, row_id), 'p') AS fail_runs
    FROM results JOIN courses USING (assessment_type)
    WHERE student_id IS NOT NULL AND course_name IS NOT NULL AND standard_score IS NOT NULL
      AND exam_date <= DATE '2025-08-31'
    GROUP BY ALL
)
SELECT * EXCLUDE (fail_runs), last_score - first_score AS gain,
       length(list_max(fail_runs)) AS longest_fail_run, length(fail_runs[-1]) AS current_fail_run
FROM tracks
