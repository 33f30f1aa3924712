SELECT * FROM checked_teachers WHERE incomplete OR duplicated
