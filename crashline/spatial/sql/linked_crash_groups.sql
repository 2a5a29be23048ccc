WITH RECURSIVE close AS MATERIALIZED (
    SELECT row_id, other_id FROM ${crashes_within_an_hour} WHERE gap <= 1800000000 AND distance <= 100
    UNION
    SELECT row_id, min(row_id) OVER (PARTITION BY crash_record_id) FROM crash_events WHERE crash_record_id <> ''
), links AS MATERIALIZED (
    SELECT * FROM (SELECT row_id, other_id FROM close UNION SELECT other_id, row_id FROM close) WHERE row_id <> other_id
), reached (origin, row_id) AS (
    SELECT row_id, row_id FROM links GROUP BY row_id HAVING min(other_id) > row_id
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (row_id) WHERE other_id > origin
)
SELECT row_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY row_id
