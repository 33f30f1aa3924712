WITH sittings AS (
    SELECT * FROM delivered_tests
    WHERE (school_id || student_id || assessment_type || assessment_date) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id, student_id, assessment_type, assessment_date
                               ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT school_id, school_name, count(*) AS sitting_count,
       count(*) FILTER (standard_score >= 55) AS pass_count,
       floor(pass_count * 10000 / sitting_count + 0.5) / 100 AS pass_rate_percent
FROM sittings
JOIN (SELECT school_id, first(school_name ORDER BY row_id) AS school_name
      FROM schools GROUP BY ALL) USING (school_id)
GROUP BY school_id, school_name
