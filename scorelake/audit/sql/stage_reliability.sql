WITH records AS (
    SELECT *, date_trunc('month', created_at)::DATE AS run_month,
           split_part(error_message, chr(10), 1) AS first_line,
           EXISTS (SELECT 1 FROM run_ledger later
                   WHERE later.run_id = r.run_id AND later.stage = r.stage
                     AND later.status = 'SUCCESS' AND later.created_at > r.created_at) AS recovered
    FROM (SELECT DISTINCT * FROM run_ledger) r
),
top_errors AS (
    SELECT stage, run_month, first_line AS top_error
    FROM records
    WHERE status = 'FAILED' AND first_line <> ''
    GROUP BY stage, run_month, first_line
    QUALIFY row_number() OVER (PARTITION BY stage, run_month ORDER BY count(*) DESC, first_line) = 1
)
SELECT stage, run_month, count(*) AS attempt_count,
       count(*) FILTER (status = 'FAILED') AS failure_count,
       100 * failure_count / attempt_count AS failure_rate_percent,
       count(*) FILTER (status = 'FAILED' AND recovered) AS recovered_count,
       coalesce(sum(row_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_processed, top_error
FROM records LEFT JOIN top_errors USING (stage, run_month)
GROUP BY stage, run_month, top_error
