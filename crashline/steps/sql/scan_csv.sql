SELECT * EXCLUDE (is_long, needs_date) FROM ${people_file_records}
