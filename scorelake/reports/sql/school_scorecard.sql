WITH cards AS (
    SELECT school_id, school_year, count(*) AS result_count,
           count(DISTINCT student_id) AS student_count,
           round(avg(standard_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
           median(standard_score) AS median_score,
           floor(count(*) FILTER (standard_score >= 55) * 10000 / count(*) + 0.5) / 100
               AS pass_rate_percent
    FROM results
    WHERE school_id IS NOT NULL AND school_year IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN avg_score IS NOT NULL
            THEN rank() OVER (PARTITION BY school_year ORDER BY avg_score DESC NULLS LAST)
       END AS year_rank,
       lag(avg_score) OVER (PARTITION BY school_id ORDER BY school_year) AS previous_avg_score
FROM cards
