-- Named tables that the statements of the queries build on.
WITH delivered_tests AS (
    SELECT * REPLACE (if(isnan(standard_score), NULL, standard_score) AS standard_score),
           CASE WHEN regexp_full_match(assessment_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND try_strptime(assessment_date, '%d/%m/%Y')
                     BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
                THEN try_strptime(assessment_date, '%d/%m/%Y')::DATE END AS exam_date
    FROM raw_tests
),
delivered_grading_groups AS (
    SELECT * REPLACE (if(isnan(score_min), NULL, score_min) AS score_min,
                      if(isnan(score_max), NULL, score_max) AS score_max)
    FROM raw_grading_groups
),
results AS (
    SELECT * FROM delivered_tests
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY student_id, teacher_id, school_id, school_year, assessment_type,
                     assessment_level_id, assessment_date, standard_score, note)
),
students AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS student_key
    FROM (SELECT * EXCLUDE (row_id, received_at), min(row_id) AS row_id
          FROM raw_students WHERE student_id IS NOT NULL GROUP BY ALL)
),
teachers AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS teacher_key
    FROM (SELECT * EXCLUDE (row_id, received_at), min(row_id) AS row_id
          FROM raw_teachers WHERE teacher_id IS NOT NULL GROUP BY ALL)
),
schools AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS school_key
    FROM (SELECT * EXCLUDE (row_id, received_at), min(row_id) AS row_id
          FROM raw_schools WHERE school_id IS NOT NULL GROUP BY ALL)
),
test_details AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS test_key
    FROM (SELECT * EXCLUDE (row_id, received_at), min(row_id) AS row_id
          FROM raw_test_details WHERE assessment_type IS NOT NULL GROUP BY ALL)
),
grading_groups AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS grading_group_key
    FROM (SELECT * EXCLUDE (row_id, received_at), min(row_id) AS row_id
          FROM delivered_grading_groups WHERE assessment_level_id IS NOT NULL GROUP BY ALL)
),
facts AS (
    SELECT r.*, d.test_id, d.test_name, d.course_name, d.note AS detail_note,
           g.grading_group_key, g.grading_group,
           row_number() OVER (ORDER BY r.row_id, d.row_id, g.row_id) AS fact_test_key
    FROM results r
    LEFT JOIN test_details d USING (assessment_type)
    LEFT JOIN grading_groups g USING (assessment_level_id)
),
reporting_facts AS (
    SELECT fact_test_key AS test_result_key,
           (SELECT min(student_key) FROM students WHERE student_id = f.student_id) AS student_key,
           (SELECT min(teacher_key) FROM teachers WHERE teacher_id = f.teacher_id) AS teacher_key,
           (SELECT min(school_key) FROM schools WHERE school_id = f.school_id) AS school_key,
           (SELECT min(test_key) FROM test_details WHERE test_id = f.test_id) AS test_key,
           exam_date, standard_score AS score, student_id, teacher_id, school_id, test_id,
           assessment_level_id, grading_group
    FROM facts f
),
courses AS (
    SELECT assessment_type, first(course_name ORDER BY row_id) AS course_name
    FROM test_details GROUP BY ALL
),
bands AS (
    SELECT assessment_level_id, max(score_min) AS score_min, min(score_max) AS score_max
    FROM grading_groups GROUP BY ALL
),
keyed_datasets (dataset, key_column) AS (
    VALUES ('students', 'student_id'), ('schools', 'school_id'),
           ('test_details', 'assessment_type'), ('grading_groups', 'assessment_level_id')
),
keyed_rows AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, key_value) AS group_size
    FROM (SELECT 'students' AS dataset, row_id, student_id AS key_value FROM students
          UNION ALL SELECT 'schools', row_id, school_id FROM schools
          UNION ALL SELECT 'test_details', row_id, assessment_type FROM test_details
          UNION ALL SELECT 'grading_groups', row_id, assessment_level_id FROM grading_groups)
),
checked_teachers AS (
    SELECT row_id, teacher_id, school_id, school_year, course_name, course_no, teacher_name,
           (school_id || school_year || course_name || course_no) IS NULL AS incomplete,
           count(*) OVER (PARTITION BY teacher_id, school_id, school_year, course_name, course_no)
               > 1 AS duplicated
    FROM teachers
),
badly_dated AS (
    SELECT * FROM results WHERE exam_date IS NULL OR exam_date > DATE '2025-08-31'
),
badly_scored AS (
    SELECT * FROM facts LEFT JOIN bands USING (assessment_level_id)
    WHERE standard_score IS NULL OR standard_score < score_min OR standard_score > score_max
),
flagged_rows AS (
    SELECT dataset, row_id FROM keyed_rows WHERE group_size > 1
    UNION ALL SELECT 'teachers', row_id FROM checked_teachers WHERE incomplete OR duplicated
    UNION ALL SELECT 'tests', row_id FROM badly_dated
),
split_results AS (
    SELECT *, standard_score BETWEEN 0 AND 100 AS on_scale,
           on_scale AND exam_date < DATE '2024-08-01' AS is_history,
           exam_date BETWEEN DATE '2024-08-01' AND DATE '2025-07-31' AS in_target_year
    FROM results
),
sheets AS (
    SELECT *, CASE WHEN entity IS NULL THEN 'skipped'
                   WHEN sheet_index < max(sheet_index) OVER (PARTITION BY workbook_id, entity)
                   THEN 'superseded' ELSE 'used' END AS status
    FROM (SELECT workbook_id, sheet_index, sheet_name,
                 lower(regexp_replace(sheet_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                     AS trimmed,
                 CASE WHEN trimmed IN ('student', 'teacher', 'school', 'test') THEN trimmed || 's'
                      WHEN trimmed IN ('students', 'teachers', 'schools', 'tests') THEN trimmed
                      WHEN trimmed IN ('test details', 'test_details') THEN 'test_details'
                      WHEN trimmed IN ('grading group', 'grading groups', 'grading_groups')
                      THEN 'grading_groups' END AS entity
          FROM sheet_rows WHERE row_no = 0)
),
sheet_headers AS (
    SELECT *, lower(regexp_replace(raw_header, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                  AS light_name,
           CASE replace(light_name, ' ', '_') WHEN 'assessement_level_id' THEN 'assessment_level_id'
                ELSE replace(light_name, ' ', '_') END AS standard_name
    FROM (SELECT workbook_id, sheet_index, (generate_subscripts(headers, 1) - 1)::INT AS column_no,
                 unnest(headers) AS raw_header
          FROM sheet_rows WHERE row_no = 0)
),
sheet_columns AS (
    SELECT workbook_id, sheet_index, standard_name AS column_name, min(column_no) AS column_no
    FROM sheet_headers GROUP BY ALL
),
routed_cells AS (
    SELECT workbook_id, sheet_index, row_no, entity, status, column_name,
           cells[column_no + 1] AS cell,
           column_name = CASE entity WHEN 'students' THEN 'student_id'
                                     WHEN 'teachers' THEN 'teacher_id'
                                     WHEN 'schools' THEN 'school_id'
                                     WHEN 'test_details' THEN 'assessment_type'
                                     WHEN 'grading_groups' THEN 'assessment_level_id' END AS is_id
    FROM sheet_rows
    JOIN sheets USING (workbook_id, sheet_index)
    LEFT JOIN sheet_columns USING (workbook_id, sheet_index)
    WHERE entity IS NOT NULL
),
routed_rows AS (
    SELECT workbook_id, sheet_index, row_no, entity, status,
           max(cell) FILTER (is_id) AS entity_id,
           coalesce(bool_or(is_id AND cell IS NULL), false) AS rejected,
           list((column_name, cell) ORDER BY column_name) FILTER (cell IS NOT NULL) AS texts
    FROM routed_cells WHERE row_no > 0 GROUP BY ALL
),
silver_sheet_rows AS (
    SELECT * FROM routed_rows WHERE status = 'used' AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY entity, texts ORDER BY workbook_id, row_no) = 1
)
