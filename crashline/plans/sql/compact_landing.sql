WITH crashes AS MATERIALIZED ${upsert_amended_crashes}, people AS MATERIALIZED ${append_new_people}, incidents AS (
    WITH crash_events AS (SELECT * FROM crashes), crash_people AS (SELECT * FROM people)
    SELECT * FROM ${build_incidents}
)
SELECT crashes.*,
       (SELECT count(*) FROM people WHERE crash_record_id = crashes.crash_record_id) AS people_rows,
       (SELECT count(*) FROM incidents WHERE crash_record_id = crashes.crash_record_id) AS incident_rows,
       (SELECT min(prim_contributory_cause) FROM incidents WHERE crash_record_id = crashes.crash_record_id)
           AS published_cause
FROM crashes
