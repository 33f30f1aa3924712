SELECT row_id, student_id, assessment_type, school_year, standard_score,
       count(*) OVER cohort AS cohort_size,
       50 * (rank() OVER by_score - 1 + count(*) OVER by_score) / cohort_size AS percentile_rank,
       CASE WHEN min(standard_score) OVER cohort < max(standard_score) OVER cohort
            THEN 50 + 10 * (standard_score - avg(standard_score) OVER cohort)
                         / stddev_samp(standard_score) OVER cohort END AS t_score
FROM results
WHERE assessment_type IS NOT NULL AND school_year IS NOT NULL AND standard_score IS NOT NULL
WINDOW cohort AS (PARTITION BY assessment_type, school_year),
       by_score AS (PARTITION BY assessment_type, school_year ORDER BY standard_score)
