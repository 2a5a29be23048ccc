-- Whether each JSON export can be landed, with its list of rows.
WITH documents AS (
    SELECT file_id, file_name, CASE WHEN json_valid(body) THEN body END AS document FROM crash_files
), lists AS (
    SELECT *, json_extract(document, '$.data[*]') AS data_rows FROM documents
)
SELECT file_id, file_name, data_rows,
       CASE WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN len(list_filter(data_rows, lambda item: coalesce(json_array_length(item), 0) = 0)) > 0
                THEN 'bad_row'
            ELSE 'ok' END AS status
FROM lists
