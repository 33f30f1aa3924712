SELECT row_id, school_id, (exam_date <= DATE '2025-08-31') IS NOT TRUE AS bad_date,
       (standard_score IS NULL OR standard_score < score_min OR standard_score > score_max) IS TRUE
           AS bad_score
FROM delivered_tests LEFT JOIN bands USING (assessment_level_id)
WHERE bad_date OR bad_score
