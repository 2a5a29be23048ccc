WITH earlier AS (
    SELECT CAST(date_trunc('month', crash_date) AS DATE) AS crash_month, count(*) AS total, count(sex) AS people
    FROM ${build_incidents}
    GROUP BY ALL
), later AS (
    SELECT CAST(date_trunc('month', crash_date) AS DATE) AS crash_month, count(*) AS total, count(sex) AS people
    FROM ${filled_crashes} AS crashes
    LEFT JOIN ${filled_people} AS people
        ON people.crash_record_id = crashes.crash_record_id AND form_date >= TIMESTAMP '2023-01-01'
    WHERE raw_date >= '2023-01-01T00:00:00'
    GROUP BY ALL
)
SELECT later.crash_month, coalesce(earlier.total, 0) AS rows_before, later.total AS rows_after,
       coalesce(earlier.people, 0) AS people_before, later.people AS people_after
FROM later LEFT JOIN earlier ON earlier.crash_month IS NOT DISTINCT FROM later.crash_month
