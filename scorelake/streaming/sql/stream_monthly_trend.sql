SELECT date_trunc('month', exam_date)::DATE AS exam_month, count(*) AS result_count,
       count(standard_score) AS scored_count,
       round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score
FROM results
GROUP BY ALL
