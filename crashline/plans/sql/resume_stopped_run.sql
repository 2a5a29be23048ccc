SELECT * FROM ${incidents_from_files}
