-- The texts of each row that silver keeps of landed sheets, by column name.
SELECT entity, row_number() OVER (ORDER BY workbook_id, row_no) AS row_id,
       map_from_entries(coalesce(texts, [])) AS texts
FROM silver_sheet_rows
