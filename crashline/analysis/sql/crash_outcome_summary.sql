WITH people AS (
    SELECT *, list_position(['NONE', 'POSSIBLE', 'MINOR', 'SERIOUS', 'FATAL'], injury_classification) AS grade
    FROM ${clean_people}
), crashes AS (
    SELECT crash_record_id, count(*) AS crash_rows, min(crash_date) AS crash_date
    FROM ${clean_crashes}
    WHERE crash_record_id IS NOT NULL
    GROUP BY ALL
)
SELECT crash_record_id, crash_rows, crash_date, count(age) AS people,
       count(*) FILTER (grade > 1) AS injured, count(*) FILTER (grade = 5) AS killed,
       arg_max(injury_classification, grade) AS worst_injury,
       min(age) FILTER (age >= 0) AS youngest, max(age) FILTER (age >= 0) AS oldest
FROM crashes LEFT JOIN people USING (crash_record_id)
GROUP BY ALL
