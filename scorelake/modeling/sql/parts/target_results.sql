-- The results whose score is to be predicted, and the baseline that predictions have to beat.
SELECT row_id, student_id, assessment_type, standard_score AS actual_score,
       coalesce(past_mean, (SELECT avg(standard_score) FROM split_results WHERE is_history))
           AS baseline_score
FROM split_results
LEFT JOIN (SELECT student_id, avg(standard_score) AS past_mean
           FROM split_results WHERE is_history GROUP BY ALL) USING (student_id)
WHERE in_target_year
