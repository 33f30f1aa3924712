WITH known AS (
    SELECT * EXCLUDE (row_id, received_at), min(row_id) AS row_id
    FROM delivered_tests
    WHERE received_at < DATE '2024-08-01' AND exam_date < DATE '2024-08-01'
      AND student_id IS NOT NULL AND standard_score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT student_id, count(*) AS result_count, avg(standard_score) AS avg_score,
       stddev_samp(standard_score) AS score_stddev, min(standard_score) AS min_score,
       count(*) FILTER (standard_score >= 55) / count(*) AS pass_share,
       count(DISTINCT school_id) AS school_count,
       last(standard_score ORDER BY exam_date, row_id) AS last_score,
       (DATE '2024-08-01' - max(exam_date))::INT AS days_since_last,
       avg(standard_score) FILTER (exam_date >= DATE '2023-08-01') AS recent_avg_score
FROM known
GROUP BY ALL
