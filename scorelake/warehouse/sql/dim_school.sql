SELECT school_id, school_name, municipality, school_key FROM schools
