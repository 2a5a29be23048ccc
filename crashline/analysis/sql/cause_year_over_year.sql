WITH months AS (
    SELECT CAST(date_trunc('month', crashed_at) AS DATE) AS crash_month,
           coalesce(nullif(prim_contributory_cause, ''), 'No Data') AS prim_contributory_cause, count(*) AS crashes
    FROM ${typed_crashes}
    WHERE crashed_at IS NOT NULL
    GROUP BY 1, 2
), past AS (
    SELECT CAST(crash_month + INTERVAL 1 YEAR AS DATE) AS crash_month, prim_contributory_cause, crashes AS earlier
    FROM months
)
SELECT crash_month, prim_contributory_cause, crashes,
       CAST(sum(crashes) OVER (PARTITION BY prim_contributory_cause, year(crash_month) ORDER BY crash_month) AS BIGINT)
           AS year_to_date,
       coalesce(earlier, 0) AS year_before, (crashes - earlier) / earlier AS growth
FROM months LEFT JOIN past USING (crash_month, prim_contributory_cause)
