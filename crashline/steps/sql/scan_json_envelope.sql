SELECT file_id, position, CAST(to_json(entry) AS VARCHAR) AS entry FROM ${crash_file_entries}
