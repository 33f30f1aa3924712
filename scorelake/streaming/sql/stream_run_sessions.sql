WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY run_id ORDER BY created_at) AS gap
    FROM (SELECT DISTINCT * FROM run_ledger)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY run_id ORDER BY created_at) AS execution
    FROM gaps
)
SELECT run_id, min(created_at) AS first_record_at, max(created_at) AS last_record_at,
       count(*) AS record_count, count(*) FILTER (status = 'FAILED') AS failure_count,
       bool_or(stage = 'gold_materialization' AND status = 'SUCCESS') AS reached_gold
FROM numbered
GROUP BY run_id, execution
