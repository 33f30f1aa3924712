SELECT assessment_type, test_id, test_name, course_name, note, test_key FROM test_details
