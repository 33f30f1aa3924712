SELECT grading_group, count(*) AS student_count
FROM facts
GROUP BY ALL
ORDER BY grading_group NULLS LAST
