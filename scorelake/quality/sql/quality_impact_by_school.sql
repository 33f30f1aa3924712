WITH checked AS (
    SELECT school_id, standard_score,
           (exam_date IS NULL OR exam_date > DATE '2025-08-31' OR standard_score IS NULL
            OR standard_score < score_min OR standard_score > score_max) IS TRUE AS flagged
    FROM results LEFT JOIN bands USING (assessment_level_id)
)
SELECT school_id, count(*) AS result_count, count(*) FILTER (flagged) AS flagged_count,
       avg(standard_score) AS avg_score_all,
       avg(standard_score) FILTER (NOT flagged) AS avg_score_clean
FROM checked
GROUP BY ALL
