SELECT test_details.test_name,
       round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round(stddev_samp(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS score_stddev
FROM facts JOIN test_details USING (test_id)
GROUP BY ALL
ORDER BY avg_score NULLS LAST
