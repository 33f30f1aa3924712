-- The school report, given the silver rows of decoded workbooks as the raw tables.
SELECT school_name, count(*) AS result_count,
       round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       floor(count(*) FILTER (standard_score >= 55) * 10000 / count(*) + 0.5) / 100
           AS pass_rate_percent
FROM facts JOIN schools USING (school_id)
GROUP BY ALL
