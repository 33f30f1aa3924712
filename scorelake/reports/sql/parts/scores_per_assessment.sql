-- The scores whose percentiles are estimated.
SELECT assessment_type, standard_score
FROM results
WHERE assessment_type IS NOT NULL AND standard_score IS NOT NULL
