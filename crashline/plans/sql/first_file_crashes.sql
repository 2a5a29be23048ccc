-- The first record of each row_id among the accepted JSON exports.
WITH entries AS ${crash_file_entries}
SELECT * EXCLUDE (file_name, position, entry) FROM ${named_entries}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_id, position) = 1
