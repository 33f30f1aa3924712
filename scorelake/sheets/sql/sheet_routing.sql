SELECT workbook_id, sheet_index, sheets.sheet_name, entity, status,
       count(*) FILTER (row_no > 0) AS data_rows
FROM sheets JOIN sheet_rows USING (workbook_id, sheet_index)
GROUP BY ALL
