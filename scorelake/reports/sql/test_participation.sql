WITH scored AS (SELECT * FROM results WHERE standard_score IS NOT NULL),
listed AS (
    SELECT school_id,
           student_id IN (SELECT student_id FROM scored) AS tested,
           student_id IN (SELECT student_id FROM scored WHERE school_year = '2024/25') AS in_year
    FROM raw_students
    WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT school_id, count(*) AS listed_count, count(*) FILTER (tested) AS tested_count,
       count(*) FILTER (in_year) AS tested_in_year_count,
       listed_count - tested_count AS untested_count,
       100 * tested_count / listed_count AS participation_percent
FROM listed
GROUP BY school_id
