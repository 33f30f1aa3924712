WITH expected AS (
    SELECT workbook_id, unnest([
        ['grading_groups', 'assessment_level_id', 'fail'], ['tests', 'assessment_level_id', 'fail'],
        ['test_details', 'assessment_type', 'fail'], ['tests', 'assessment_type', 'fail'],
        ['students', 'student_id', 'warn'], ['teachers', 'teacher_id', 'warn'],
        ['schools', 'school_id', 'warn'],
        ['tests', 'assessment_date', 'skip'], ['tests', 'standard_score', 'skip'],
        ['teachers', 'school_id', 'skip'], ['teachers', 'school_year', 'skip'],
        ['teachers', 'course_name', 'skip'], ['teachers', 'course_no', 'skip']]) AS entry
    FROM (SELECT DISTINCT workbook_id FROM sheet_rows)
)
SELECT workbook_id, entity, column_name, policy, sheet_index IS NULL AS sheet_missing
FROM (SELECT workbook_id, entry[1] AS entity, entry[2] AS column_name, entry[3] AS policy
      FROM expected)
LEFT JOIN (SELECT * FROM sheets WHERE status = 'used') USING (workbook_id, entity)
ANTI JOIN sheet_columns USING (workbook_id, sheet_index, column_name)
