-- The sets of teachers that share a student.
SELECT list(DISTINCT teacher_id) AS teacher_ids
FROM raw_tests
WHERE student_id IS NOT NULL AND teacher_id IS NOT NULL
GROUP BY student_id
