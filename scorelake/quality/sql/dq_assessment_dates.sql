SELECT row_id, assessment_date, exam_date,
       CASE WHEN assessment_date IS NULL THEN 'missing'
            WHEN exam_date IS NULL THEN 'invalid' ELSE 'future' END AS reason
FROM badly_dated
