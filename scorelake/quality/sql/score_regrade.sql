WITH regraded AS (
    SELECT r.row_id, student_id, standard_score, r.assessment_level_id AS awarded_level_id,
           g.assessment_level_id AS band_level_id, g.grading_group AS band_group
    FROM results r LEFT JOIN grading_groups g ON standard_score BETWEEN score_min AND score_max
    WHERE standard_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY g.row_id) = 1
)
SELECT * FROM regraded WHERE (awarded_level_id = band_level_id) IS NOT TRUE
