SELECT workbook_id, sheet_index, row_no, entity, entity_id, 'silver' AS destination
FROM silver_sheet_rows
UNION ALL
SELECT workbook_id, sheet_index, row_no, entity, entity_id, 'quarantine'
FROM routed_rows WHERE rejected
