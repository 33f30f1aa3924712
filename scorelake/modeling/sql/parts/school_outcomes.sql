-- The averages that a school's forecast starts from and is compared with.
SELECT school_id,
       coalesce(avg(standard_score) FILTER (is_history AND exam_date >= DATE '2023-08-01'),
                avg(standard_score) FILTER (is_history)) AS last_avg_score,
       avg(standard_score) FILTER (in_target_year AND on_scale) AS actual_avg_score,
       count(*) FILTER (in_target_year AND on_scale) AS target_count
FROM split_results
WHERE school_id IS NOT NULL
GROUP BY school_id
HAVING last_avg_score IS NOT NULL
