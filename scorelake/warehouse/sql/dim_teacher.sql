SELECT teacher_id, teacher_name, school_id, school_year, course_name, course_no, teacher_key
FROM teachers
