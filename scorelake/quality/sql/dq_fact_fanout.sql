WITH usage (dataset, key_value, row_id) AS (
    SELECT 'test_details', assessment_type, row_id FROM results
    UNION ALL SELECT 'grading_groups', assessment_level_id, row_id FROM results
)
SELECT dataset, key_value, group_size, count(row_id) AS result_count,
       count(row_id) * (group_size - 1) AS added_rows
FROM (SELECT DISTINCT dataset, key_value, group_size FROM keyed_rows
      WHERE group_size > 1 AND dataset IN ('test_details', 'grading_groups'))
LEFT JOIN usage USING (dataset, key_value)
GROUP BY dataset, key_value, group_size
