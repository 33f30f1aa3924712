-- Every column of the at-risk students but the risk itself.
SELECT student_id, count(*) FILTER (is_history) AS history_count,
       count(*) FILTER (is_history AND standard_score < 55) / history_count AS fail_share,
       avg(standard_score) FILTER (in_target_year AND on_scale) < 55 AS failed_next_year
FROM split_results
WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING history_count > 0
