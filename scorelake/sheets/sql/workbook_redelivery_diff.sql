WITH versions AS (
    SELECT workbook_id,
           lag(workbook_id) OVER (PARTITION BY file_name ORDER BY received_at, workbook_id)
               AS previous_workbook_id
    FROM (SELECT DISTINCT workbook_id, file_name, received_at FROM sheet_rows)
    QUALIFY previous_workbook_id IS NOT NULL
),
occurrences AS (
    SELECT v.*, sheet_name, headers, cells,
           count(*) FILTER (row_no > 0 AND r.workbook_id = v.workbook_id) AS in_new,
           count(*) FILTER (row_no > 0 AND r.workbook_id = v.previous_workbook_id) AS in_old
    FROM versions v JOIN sheet_rows r ON r.workbook_id IN (v.workbook_id, v.previous_workbook_id)
    GROUP BY ALL
)
SELECT workbook_id, sheet_name, previous_workbook_id,
       sum(least(in_new, in_old))::BIGINT AS unchanged_rows,
       sum(greatest(in_new - in_old, 0))::BIGINT AS added_rows,
       sum(greatest(in_old - in_new, 0))::BIGINT AS removed_rows
FROM occurrences
GROUP BY ALL
