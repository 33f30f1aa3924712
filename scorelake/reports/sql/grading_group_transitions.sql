WITH moves AS (
    SELECT course_name, grading_group AS to_group,
           lag(grading_group) OVER (PARTITION BY student_id, course_name
                                    ORDER BY exam_date, row_id) AS from_group
    FROM results
    JOIN courses USING (assessment_type)
    JOIN (SELECT assessment_level_id, first(grading_group ORDER BY row_id) AS grading_group
          FROM grading_groups GROUP BY ALL) USING (assessment_level_id)
    WHERE student_id IS NOT NULL AND course_name IS NOT NULL AND grading_group IS NOT NULL
      AND exam_date <= DATE '2025-08-31'
)
SELECT course_name, from_group, to_group, count(*) AS transition_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY course_name, from_group) AS share_percent
FROM moves
WHERE from_group IS NOT NULL
GROUP BY course_name, from_group, to_group
