WITH bounded AS (
    SELECT standard_score, min(score_min) OVER () AS low, max(score_max) OVER () AS high
    FROM facts LEFT JOIN grading_groups USING (grading_group_key)
)
SELECT min(low) AS envelope_min, max(high) AS envelope_max, count(*) AS element_count,
       count(*) - count(standard_score) AS missing_count,
       count(*) FILTER (standard_score < low OR standard_score > high) AS unexpected_count,
       unexpected_count = 0 AS success
FROM bounded
