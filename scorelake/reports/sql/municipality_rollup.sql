SELECT CASE grouping(municipality, school_id)
            WHEN 0 THEN 'school' WHEN 1 THEN 'municipality' ELSE 'total' END AS rollup_level,
       municipality, school_id, count(*) AS result_count,
       count(DISTINCT student_id) AS student_count, avg(standard_score) AS avg_score,
       100 * count(*) FILTER (standard_score >= 55) / nullif(count(*), 0) AS pass_rate_percent
FROM results
JOIN (SELECT school_id, first(municipality ORDER BY row_id) AS municipality
      FROM schools GROUP BY ALL) USING (school_id)
GROUP BY ROLLUP (municipality, school_id)
