SELECT student_id, student_name, school_id, birth_year, student_key FROM students
