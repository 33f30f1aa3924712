SELECT fact_test_key, row_id, assessment_level_id, standard_score, score_min, score_max,
       CASE WHEN standard_score IS NULL THEN 'missing'
            WHEN standard_score < score_min THEN 'below' ELSE 'above' END AS reason
FROM badly_scored
