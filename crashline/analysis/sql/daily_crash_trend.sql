WITH days AS (
    SELECT CAST(crashed_at AS DATE) AS crash_day, count(*) AS total
    FROM ${typed_crashes}
    WHERE crashed_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT crash_day, coalesce(total, 0) AS crashes
    FROM (
        SELECT CAST(unnest(generate_series(min(crash_day), max(crash_day), INTERVAL 1 DAY)) AS DATE) AS crash_day
        FROM days
    )
    LEFT JOIN days USING (crash_day)
)
SELECT crash_day, crashes,
       CASE WHEN count(*) OVER week = 7 THEN avg(crashes) OVER week END AS average_7,
       CASE WHEN count(*) OVER past = 28 THEN avg(crashes) OVER past END AS baseline_28,
       CASE WHEN count(*) OVER past = 28
            THEN crashes > avg(crashes) OVER past + 3 * stddev_pop(crashes) OVER past + 1e-9 END AS unusual
FROM calendar
WINDOW week AS (ORDER BY crash_day ROWS 6 PRECEDING),
       past AS (ORDER BY crash_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
