WITH counts AS (
    SELECT column_name, CAST(date_trunc('month', crash_date) AS DATE) AS crash_month, category, count(*) AS total
    FROM ${clean_crashes}
        UNPIVOT (category FOR column_name IN (weather_condition, lighting_condition, prim_contributory_cause))
    WHERE crash_date IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, total / sum(total) OVER (PARTITION BY column_name, crash_month) AS share FROM counts
), past AS (
    SELECT column_name, CAST(crash_month + INTERVAL 1 MONTH AS DATE) AS crash_month, category, share AS past_share
    FROM shares
)
SELECT column_name, crash_month, CAST(sum(total) AS BIGINT) AS crashes,
       CASE WHEN count(past_share) > 0 THEN sum(abs(coalesce(share, 0) - coalesce(past_share, 0))) / 2 END AS drift,
       CASE WHEN count(past_share) > 0 THEN count(*) - count(past_share) END AS new_values
FROM shares FULL JOIN past USING (column_name, crash_month, category)
GROUP BY ALL
HAVING count(total) > 0
