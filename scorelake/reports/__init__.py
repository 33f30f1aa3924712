"""Reports on schools, teachers, students and assessments."""
