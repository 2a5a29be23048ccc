SELECT crash_record_id, coalesce(crash_rows, 0) AS crash_rows, first_row_id,
       coalesce(people_rows, 0) AS people_rows, first_person_date, last_person_date
FROM (SELECT DISTINCT crash_record_id FROM people_feed WHERE crash_record_id <> '') AS requests
LEFT JOIN (
    SELECT crash_record_id, count(*) AS crash_rows, min(row_id) AS first_row_id FROM crash_events GROUP BY ALL
) AS crashes USING (crash_record_id)
LEFT JOIN (
    SELECT crash_record_id, count(*) AS people_rows,
           min(crash_date) AS first_person_date, max(crash_date) AS last_person_date
    FROM crash_people GROUP BY ALL
) AS people USING (crash_record_id)
