SELECT student_id, teacher_id, school_id, school_year, assessment_type, assessment_level_id,
       assessment_date, standard_score, note AS note_x, test_id, test_name, course_name,
       detail_note AS note_y, grading_group_key, fact_test_key
FROM facts
