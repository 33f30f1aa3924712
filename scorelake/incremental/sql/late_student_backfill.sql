WITH first_listings AS (
    SELECT * FROM raw_students
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY received_at, row_id) = 1
)
SELECT r.row_id, student_id, r.received_at, if(s.row_id IS NULL, 'pending', 'linked') AS status,
       s.row_id AS student_row_id, s.received_at AS linked_at,
       (s.received_at::DATE - r.received_at::DATE)::INT AS wait_days
FROM results r LEFT JOIN first_listings s USING (student_id)
WHERE student_id IS NOT NULL AND (s.row_id IS NULL OR s.received_at > r.received_at)
