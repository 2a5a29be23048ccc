SELECT * FROM ${first_file_crashes}
