WITH runs AS (
    SELECT run_id, min(created_at) AS first_record_at, max(created_at) AS last_record_at,
           count(*) AS record_count, count(*) FILTER (status = 'FAILED') AS failure_count,
           first(status ORDER BY created_at DESC, status) FILTER (stage = 'bronze_ingestion')
               AS bronze_status,
           first(status ORDER BY created_at DESC, status) FILTER (stage = 'silver_transform')
               AS silver_status,
           first(status ORDER BY created_at DESC, status) FILTER (stage = 'gold_materialization')
               AS gold_status,
           max(created_at) FILTER (stage = 'gold_materialization')
               >= max(created_at) FILTER (stage = 'silver_transform') AS gold_is_current
    FROM (SELECT DISTINCT * FROM run_ledger)
    GROUP BY ALL
)
SELECT * EXCLUDE (gold_is_current),
       CASE WHEN silver_status IS DISTINCT FROM 'SUCCESS' THEN 'silver_transform'
            WHEN gold_status = 'SUCCESS' AND gold_is_current THEN NULL
            ELSE 'gold_materialization' END AS resume_stage
FROM runs
