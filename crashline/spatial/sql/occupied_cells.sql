-- The located crashes in each map cell of 1/500 degree.
SELECT CAST(floor(lat * 500) AS INTEGER) AS cell_y, CAST(floor(lon * 500) AS INTEGER) AS cell_x, count(*) AS crashes
FROM ${typed_crashes}
WHERE is_located
GROUP BY ALL
