SELECT student_id, student_name, round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score
FROM facts JOIN students USING (student_id)
GROUP BY ALL
ORDER BY avg_score DESC NULLS LAST, student_id, student_name NULLS LAST
LIMIT 10
