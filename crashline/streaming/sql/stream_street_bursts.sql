WITH crash_events AS ${first_feed_crashes}, gaps AS (
    SELECT street_name, crashed_at,
           crashed_at >= lag(crashed_at) OVER (PARTITION BY street_name ORDER BY crashed_at) + INTERVAL 60 MINUTE
               AS is_start
    FROM ${typed_crashes}
    WHERE crashed_at IS NOT NULL AND street_name <> ''
), runs AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY street_name ORDER BY crashed_at) AS run_no FROM gaps
)
SELECT street_name, min(crashed_at) AS first_crash, max(crashed_at) AS last_crash, count(*) AS crashes
FROM runs
GROUP BY street_name, run_no
HAVING count(*) > 1
