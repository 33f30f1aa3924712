SELECT source_entity, row_id, student_id, student_name, birth_year, teacher_id, teacher_name,
       school_id, school_year, course_name, course_no, school_name, municipality, assessment_type,
       test_id, test_name, note, assessment_level_id, grading_group, score_min, score_max
FROM (SELECT 'students' AS source_entity, * FROM raw_students WHERE student_id IS NULL
      UNION ALL BY NAME
      SELECT 'teachers' AS source_entity, * FROM raw_teachers WHERE teacher_id IS NULL
      UNION ALL BY NAME
      SELECT 'schools' AS source_entity, * FROM raw_schools WHERE school_id IS NULL
      UNION ALL BY NAME
      SELECT 'test_details' AS source_entity, * FROM raw_test_details WHERE assessment_type IS NULL
      UNION ALL BY NAME
      SELECT 'grading_groups' AS source_entity, * FROM delivered_grading_groups
      WHERE assessment_level_id IS NULL)
