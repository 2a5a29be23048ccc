-- Each located, dated crash with those of the hour up to its time, and how far apart they are.
WITH events AS (
    SELECT row_id, radians(lat) AS y, radians(lon) AS x, epoch_us(crashed_at) AS micros,
           date_trunc('hour', crashed_at) AS clock_hour
    FROM ${typed_crashes}
    WHERE is_located AND crashed_at IS NOT NULL
)
SELECT own.row_id, other.row_id AS other_id, own.micros - other.micros AS gap,
       2 * 6371000 * asin(least(1, sqrt(
           sin((other.y - own.y) / 2) ^ 2 + cos(own.y) * cos(other.y) * sin((other.x - own.x) / 2) ^ 2))) AS distance
FROM (SELECT *, unnest([clock_hour, clock_hour - INTERVAL 1 HOUR]) AS searched FROM events) AS own
JOIN events AS other ON other.clock_hour = own.searched
WHERE own.micros - other.micros BETWEEN 0 AND 3600000000
