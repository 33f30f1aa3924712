SELECT workbook_id, row_no, cell['student_id'] AS student_id, cell['teacher_id'] AS teacher_id,
       cell['school_id'] AS school_id, cell['school_year'] AS school_year,
       cell['assessment_type'] AS assessment_type,
       cell['assessment_level_id'] AS assessment_level_id,
       cell['assessment_date'] AS assessment_date,
       CASE WHEN regexp_full_match(cell['standard_score'], '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(cell['standard_score'] AS DOUBLE) END AS standard_score,
       cell['note'] AS note
FROM (SELECT *, map_from_entries(texts) AS cell FROM silver_sheet_rows WHERE entity = 'tests')
