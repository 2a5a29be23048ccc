WITH all_crashes AS ${land_new_crashes}, all_people AS ${append_new_people}
SELECT * FROM (
    WITH crash_events AS (SELECT * FROM all_crashes), crash_people AS (SELECT * FROM all_people)
    SELECT * FROM ${build_incidents}
)
