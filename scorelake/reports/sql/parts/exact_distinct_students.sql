-- The counts that the sketches estimate.
SELECT school_id, school_year, count(*) AS row_count, count(DISTINCT student_id) AS student_count
FROM raw_tests
WHERE student_id IS NOT NULL AND school_id IS NOT NULL AND school_year IS NOT NULL
GROUP BY CUBE (school_id, school_year)
