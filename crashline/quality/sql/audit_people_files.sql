WITH forms AS ${people_file_records}, faults AS (
    SELECT file_id, count(*) AS data_rows, count(*) FILTER (is_long) AS long_rows,
           count(*) FILTER (needs_date AND crash_date IS NULL) AS bad_dates
    FROM ${parsed_forms}
    GROUP BY ALL
), files AS (
    SELECT file_id, coalesce(fields, []) AS header,
           (SELECT list(upper(column_name)) FROM (DESCRIBE crash_people)) AS expected,
           nullif(min(file_id) OVER (PARTITION BY body), file_id) AS repeat_of
    FROM people_files LEFT JOIN (SELECT * FROM ${people_file_lines} WHERE line_no = 0) AS heads USING (file_id)
)
SELECT file_id, coalesce(long_rows + bad_dates, 0) = 0 AS accepted, coalesce(data_rows, 0) AS data_rows,
       coalesce(long_rows, 0) AS long_rows, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(array_to_string(
           list_sort(list_filter(expected, lambda name: NOT list_contains(header, name))), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(expected, name)))), ','), '')
           AS extra_columns,
       repeat_of
FROM files LEFT JOIN faults USING (file_id)
