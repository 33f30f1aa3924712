WITH moments AS (
    SELECT * FROM raw_students
    WHERE student_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY student_id, received_at)
),
changes AS (
    SELECT * FROM moments
    QUALIFY (student_name, school_id, birth_year) IS DISTINCT FROM
            lag((student_name, school_id, birth_year))
                OVER (PARTITION BY student_id ORDER BY received_at)
)
SELECT student_id, row_number() OVER in_order::INT AS version_no, student_name, school_id,
       birth_year, received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY student_id ORDER BY received_at)
