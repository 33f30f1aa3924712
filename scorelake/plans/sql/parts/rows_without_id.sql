-- The silver rows from sheets without an id column, given as raw tables with the id '(no id)'.
SELECT dataset, count(*) AS row_count FROM keyed_rows WHERE key_value = '(no id)' GROUP BY ALL
