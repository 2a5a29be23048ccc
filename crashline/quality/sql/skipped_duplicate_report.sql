WITH kept AS (
    SELECT row_id, seq_no AS kept_seq_no, list_value(*COLUMNS(* EXCLUDE (seq_no))) AS kept_values,
           (SELECT list(column_name) FROM (DESCRIBE crash_events)) AS names
    FROM ${land_new_crashes}
), compared AS (
    SELECT seq_no, row_id, kept_seq_no,
           list_filter(names, lambda name, place: entry[place] IS DISTINCT FROM kept_values[place]) AS changed
    FROM crash_feed JOIN kept ON entry[1] IS NOT DISTINCT FROM row_id
    WHERE len(entry) > 0 AND seq_no IS DISTINCT FROM kept_seq_no
)
SELECT seq_no, row_id, kept_seq_no, CAST(len(changed) AS INTEGER) AS changed_count,
       coalesce(array_to_string(changed, ','), '') AS changed_fields
FROM compared
