SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((longitude + 180) / 360 * 2 ^ zoom) AS INTEGER) AS tile_x,
       CAST(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ^ zoom) AS INTEGER)
           AS tile_y,
       count(*) AS cases, count(DISTINCT crash_record_id) AS crashes
FROM (
    SELECT *, unnest(range(8, 17)) AS zoom
    FROM ${build_incidents}
    WHERE abs(latitude) < 85 AND abs(longitude) < 180 AND latitude NOT IN (0, -1) AND longitude NOT IN (0, -1)
)
GROUP BY 1, 2, 3
