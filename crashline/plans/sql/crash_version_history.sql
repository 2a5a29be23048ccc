WITH changes AS (
    SELECT *, [prim_contributory_cause, most_severe_injury, weather_condition] AS tracked
    FROM ${crash_versions}
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY row_id ORDER BY revision NULLS FIRST, seq_no NULLS FIRST)
)
SELECT row_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       prim_contributory_cause, most_severe_injury, weather_condition,
       revision AS valid_from, lead(revision) OVER in_order AS valid_to,
       lead(row_id) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY row_id ORDER BY revision NULLS FIRST, seq_no NULLS FIRST)
