SELECT school_name,
       floor(count(*) FILTER (standard_score >= 55) * 10000 / count(*) + 0.5) / 100
           AS pass_rate_percent
FROM facts JOIN schools USING (school_id)
GROUP BY ALL
ORDER BY pass_rate_percent DESC
