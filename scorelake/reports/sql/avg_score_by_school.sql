SELECT school_name, round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score
FROM facts JOIN schools USING (school_id)
GROUP BY ALL
ORDER BY avg_score DESC NULLS LAST
