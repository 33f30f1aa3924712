SELECT *, count(*) OVER (PARTITION BY workbook_id, sheet_index, standard_name) > 1 AS collides
FROM sheet_headers
