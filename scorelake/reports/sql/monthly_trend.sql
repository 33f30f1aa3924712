SELECT date_trunc('month', exam_date)::DATE AS exam_month,
       round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score
FROM facts
GROUP BY ALL
ORDER BY exam_month NULLS LAST
