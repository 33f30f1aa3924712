SELECT min(row_id) AS row_id, arg_min(received_at, row_id) AS received_at,
       * EXCLUDE (row_id, received_at, exam_date), count(*) AS copy_count
FROM delivered_tests
GROUP BY ALL
