SELECT entity, column_name, count(*) FILTER (row_no = 0) AS sheet_count, count(cell) AS value_count,
       CASE WHEN ends_with(column_name, '_id') OR count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]{0,17})')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?'))
            THEN 'double'
            WHEN bool_and(cell IN ('TRUE', 'FALSE')) THEN 'boolean'
            WHEN count(cell) = count(*) FILTER (
                     regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND try_strptime(cell, '%d/%m/%Y')
                         BETWEEN DATE '1677-09-22' AND DATE '2262-04-11')
            THEN 'date' ELSE 'string' END AS inferred_type
FROM routed_cells
WHERE column_name IS NOT NULL
GROUP BY entity, column_name
