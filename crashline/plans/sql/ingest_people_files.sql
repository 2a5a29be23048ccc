WITH forms AS ${people_file_records}
SELECT * EXCLUDE (is_long, needs_date) FROM ${parsed_forms}
QUALIFY NOT bool_or(is_long OR (needs_date AND crash_date IS NULL)) OVER (PARTITION BY file_id)
