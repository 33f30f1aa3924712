SELECT teacher_name, round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_student_score
FROM facts JOIN teachers USING (teacher_id)
GROUP BY ALL
ORDER BY avg_student_score DESC NULLS LAST
