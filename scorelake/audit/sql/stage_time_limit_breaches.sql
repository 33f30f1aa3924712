WITH timed AS (
    SELECT DISTINCT run_id, created_at AS silver_done_at,
           (SELECT min(gold.created_at) FROM run_ledger gold
            WHERE gold.run_id = silver.run_id AND gold.stage = 'gold_materialization'
              AND gold.created_at > silver.created_at) AS gold_at
    FROM run_ledger silver
    WHERE stage = 'silver_transform' AND status = 'SUCCESS'
)
SELECT *, date_diff('microsecond', silver_done_at, gold_at) / 1e6 AS elapsed_seconds
FROM timed
WHERE gold_at IS NULL OR elapsed_seconds > 180
