SELECT CAST(received_at AS DATE) AS received_day, count(crash_date) AS landed, count(*) - count(crash_date) AS rejected,
       count(*) FILTER (received_at > crash_date + INTERVAL 168 HOUR) AS late, min(crash_date) AS oldest_crash
FROM ${feed_people}
GROUP BY ALL
