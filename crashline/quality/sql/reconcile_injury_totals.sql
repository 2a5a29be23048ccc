SELECT row_id, crashes.crash_record_id, count(people.crash_record_id) AS people, reported_injured,
       count(*) FILTER (injury_classification IN ('POSSIBLE', 'MINOR', 'SERIOUS', 'FATAL')) AS listed_injured,
       reported_fatal, count(*) FILTER (injury_classification = 'FATAL') AS listed_fatal
FROM ${typed_crashes} AS crashes LEFT JOIN crash_people AS people ON people.crash_record_id = crashes.crash_record_id
WHERE crashes.crash_record_id IS NOT NULL
GROUP BY row_id, crashes.crash_record_id, reported_injured, reported_fatal
HAVING reported_injured <> listed_injured OR reported_fatal <> listed_fatal
