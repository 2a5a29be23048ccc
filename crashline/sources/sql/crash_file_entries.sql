-- The positional rows of the accepted JSON exports.
SELECT file_id, file_name, position, json_extract_string(item, '$[*]') AS entry
FROM (
    SELECT file_id, file_name, unnest(data_rows) AS item, unnest(range(len(data_rows))) AS position
    FROM ${crash_file_status}
    WHERE status = 'ok'
)
