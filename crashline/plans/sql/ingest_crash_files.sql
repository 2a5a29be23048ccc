SELECT * EXCLUDE (file_id) FROM ${first_file_crashes}
