SELECT dataset, row_id FROM flagged_rows
