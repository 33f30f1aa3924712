WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY workbook_id, row_no) AS place,
           map_from_entries(coalesce(texts, [])) AS cells
    FROM silver_sheet_rows
),
sheet_facts AS (
    SELECT t.place AS test_place, d.place AS detail_place,
           row_number() OVER (ORDER BY t.place, d.place, g.place) AS gold_key
    FROM (SELECT * FROM kept WHERE entity = 'tests') t
    LEFT JOIN (SELECT * FROM kept WHERE entity = 'test_details') d
        ON d.entity_id = t.cells['assessment_type']
    LEFT JOIN (SELECT * FROM kept WHERE entity = 'grading_groups') g
        ON g.entity_id = t.cells['assessment_level_id']
),
built AS (
    SELECT entity, place, count(*) AS gold_rows, min(gold_key) AS first_gold_key
    FROM (SELECT entity, place, place AS gold_key FROM kept WHERE entity NOT LIKE 'test%'
          UNION ALL SELECT 'tests', test_place, gold_key FROM sheet_facts
          UNION ALL SELECT 'test_details', detail_place, gold_key FROM sheet_facts)
    GROUP BY ALL
)
SELECT r.workbook_id, r.sheet_index, r.row_no, r.entity,
       CASE WHEN r.rejected THEN 'rejected' WHEN r.status = 'superseded' THEN 'superseded'
            WHEN (r.workbook_id, r.row_no) = (k.workbook_id, k.row_no) THEN 'kept'
            ELSE 'repeat' END AS fate,
       k.workbook_id AS kept_workbook_id, k.row_no AS kept_row_no,
       if(k.entity LIKE 'test%', 'fact_tests', 'dim_' || k.entity[:-2]) AS gold_table,
       if(k.place IS NULL, NULL, coalesce(gold_rows, 0)) AS gold_rows, first_gold_key
FROM routed_rows r
LEFT JOIN kept k ON k.entity = r.entity AND k.texts IS NOT DISTINCT FROM r.texts
    AND k.status = r.status AND k.rejected = r.rejected
LEFT JOIN built ON built.entity = k.entity AND built.place = k.place
UNION ALL BY NAME
SELECT workbook_id, sheet_index, row_no, 'skipped' AS fate
FROM sheet_rows JOIN sheets USING (workbook_id, sheet_index) WHERE entity IS NULL AND row_no > 0
