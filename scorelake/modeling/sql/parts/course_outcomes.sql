-- The courses that each student took before the cut-off, and how they did in the year after it.
SELECT student_id, course_name, bool_or(is_history) AS in_history,
       avg(standard_score) FILTER (in_target_year AND on_scale) AS target_mean
FROM split_results JOIN courses USING (assessment_type)
WHERE student_id IS NOT NULL AND course_name IS NOT NULL
GROUP BY ALL
