WITH pairs (school_year, report, label, student_id, score) AS (
    SELECT school_year, unnest(['avg_score_by_school', 'school_pass_rate']), school_name, NULL,
           standard_score
    FROM facts JOIN schools USING (school_id)
    UNION ALL
    SELECT school_year, 'top_students', student_name, student_id, standard_score
    FROM facts JOIN students USING (student_id)
    UNION ALL
    SELECT facts.school_year, 'avg_score_by_teacher', teacher_name, NULL, standard_score
    FROM facts JOIN teachers USING (teacher_id)
    UNION ALL
    SELECT school_year, 'test_difficulty', test_details.test_name, NULL, standard_score
    FROM facts JOIN test_details USING (test_id)
    UNION ALL
    SELECT school_year, 'grade_distribution', grading_group, NULL, standard_score FROM facts
    UNION ALL
    SELECT school_year, 'monthly_trend', strftime(exam_date, '%Y-%m-01'), NULL, standard_score
    FROM facts
)
SELECT school_year, report, label, student_id,
       CASE report
           WHEN 'grade_distribution' THEN count(*)
           WHEN 'school_pass_rate'
           THEN floor(count(*) FILTER (score >= 55) * 10000 / count(*) + 0.5) / 100
           ELSE round(avg(score)::DECIMAL(38, 10), 2)::DOUBLE END AS report_value,
       if(report = 'test_difficulty', round(stddev_samp(score)::DECIMAL(38, 10), 2)::DOUBLE, NULL)
           AS score_stddev
FROM pairs
GROUP BY school_year, report, label, student_id
QUALIFY report <> 'top_students' OR 10 >= row_number() OVER (
    PARTITION BY school_year, report
    ORDER BY report_value DESC NULLS LAST, student_id, label NULLS LAST)
