WITH counts (dataset, check_type, failed_records) AS (
    SELECT dataset, 'completeness', count(row_id) - count(key_value)
    FROM keyed_datasets LEFT JOIN keyed_rows USING (dataset) GROUP BY ALL
    UNION ALL
    SELECT dataset, 'uniqueness', count(*) FILTER (group_size > 1)
    FROM keyed_datasets LEFT JOIN keyed_rows USING (dataset) GROUP BY ALL
    UNION ALL SELECT 'teachers', 'completeness', count(*) FROM checked_teachers WHERE incomplete
    UNION ALL SELECT 'teachers', 'uniqueness', count(*) FROM checked_teachers WHERE duplicated
    UNION ALL SELECT 'tests', 'date_validity', count(*) FROM badly_dated
    UNION ALL SELECT 'fact_test_results', 'score_range', count(*) FROM badly_scored
)
SELECT 'run-1' AS run_id, dataset, check_type, if(failed_records = 0, 'PASSED', 'FAILED') AS status,
       failed_records
FROM counts
