-- The results from which each school's sample is drawn.
SELECT school_id, count(*) OVER (PARTITION BY school_id) AS flagged_count, row_id, assessment_date
FROM badly_dated
