-- The ledger of a run. SQL cannot decode workbooks, so this takes them decoded: as sheet_rows, and
-- their silver rows as the raw tables. A null id, from a sheet without that column, is '(no id)'.
SELECT 'bronze_ingestion' AS stage, count(*) AS row_count FROM sheet_rows WHERE row_no > 0
UNION ALL SELECT 'silver_transform', count(*) FROM routed_rows
UNION ALL SELECT 'data_quality', count(*) FROM (
    SELECT dataset, row_id FROM flagged_rows
    UNION SELECT dataset, row_id FROM keyed_rows WHERE key_value = '(no id)'
    UNION SELECT 'teachers', row_id FROM teachers WHERE teacher_id = '(no id)')
UNION ALL SELECT 'gold_materialization', count(*) FROM (
    SELECT 1 FROM students UNION ALL SELECT 1 FROM teachers UNION ALL SELECT 1 FROM schools
    UNION ALL SELECT 1 FROM grading_groups UNION ALL SELECT 1 FROM facts)
