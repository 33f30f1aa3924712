WITH averages AS (
    SELECT school_id, school_year, student_id, student_name, count(*) AS result_count,
           round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score
    FROM results
    JOIN (SELECT student_id, first(student_name ORDER BY row_id) AS student_name
          FROM students GROUP BY ALL) USING (student_id)
    WHERE school_id IS NOT NULL AND school_year IS NOT NULL AND standard_score IS NOT NULL
    GROUP BY ALL
)
SELECT school_id, school_year,
       row_number() OVER (PARTITION BY school_id, school_year
                          ORDER BY avg_score DESC, student_id)::INT AS place,
       student_id, student_name, result_count, avg_score
FROM averages
QUALIFY place <= 10
