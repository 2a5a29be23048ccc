WITH columns AS (
    SELECT 'crash_events' AS table_name, column_name FROM (DESCRIBE crash_events)
    UNION ALL
    SELECT 'crash_people', column_name FROM (DESCRIBE crash_people) WHERE column_type = 'VARCHAR'
)
SELECT table_name, column_name,
       coalesce(max(row_count) FILTER (raw IS NULL), 0) AS nulls,
       coalesce(max(row_count) FILTER (raw = ''), 0) AS empties,
       count(*) FILTER (raw <> '') AS distinct_values,
       CAST(max(length(raw)) FILTER (raw <> '') AS INTEGER) AS max_length,
       first(raw ORDER BY row_count DESC, raw) FILTER (raw <> '') AS top_value,
       coalesce(max(row_count) FILTER (raw <> ''), 0) AS top_count
FROM columns LEFT JOIN ${raw_value_counts} AS counts USING (table_name, column_name)
GROUP BY ALL
