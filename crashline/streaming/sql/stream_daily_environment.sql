WITH crash_events AS ${first_feed_crashes}
SELECT CAST(crashed_at AS DATE) AS crash_day, coalesce(nullif(weather_condition, ''), 'No Data') AS weather_condition,
       coalesce(nullif(lighting_condition, ''), 'No Data') AS lighting_condition, count(*) AS crashes
FROM ${typed_crashes}
WHERE received_at <= crashed_at + INTERVAL 168 HOUR
GROUP BY 1, 2, 3
