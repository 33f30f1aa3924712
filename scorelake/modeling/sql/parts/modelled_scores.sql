-- The observations from which the effects of students, assessments and teachers are fitted.
SELECT student_id, assessment_type, teacher_id, standard_score
FROM results
WHERE student_id IS NOT NULL AND assessment_type IS NOT NULL AND standard_score IS NOT NULL
