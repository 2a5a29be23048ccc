WITH cells AS (
    SELECT factor, category, injury_classification, count(*) AS seen
    FROM (SELECT * REPLACE (CAST(nullif(crash_hour, -1) AS VARCHAR) AS crash_hour) FROM ${graded_incidents})
        UNPIVOT (category FOR factor IN (
            crash_hour, weather_condition, lighting_condition, prim_contributory_cause, sex, safety_equipment,
            airbag_deployed, driver_action, physical_condition, cell_phone_use))
    WHERE category <> 'No Data'
    GROUP BY ALL
), expected AS (
    SELECT *, sum(seen) OVER (PARTITION BY factor, category)
              * sum(seen) OVER (PARTITION BY factor, injury_classification)
              / sum(seen) OVER (PARTITION BY factor) AS expected
    FROM cells
), tables AS (
    -- An empty cell adds its expected count, and those add up to what the other cells leave.
    SELECT factor, CAST(sum(seen) AS BIGINT) AS total,
           count(DISTINCT category) AS r, count(DISTINCT injury_classification) AS c,
           greatest(sum((seen - expected) ^ 2 / expected) + sum(seen - expected), 0) AS statistic
    FROM expected
    GROUP BY ALL
), factors AS (
    SELECT unnest(['crash_hour', 'weather_condition', 'lighting_condition', 'prim_contributory_cause', 'sex',
        'safety_equipment', 'airbag_deployed', 'driver_action', 'physical_condition', 'cell_phone_use']) AS factor
)
SELECT factor, coalesce(total, 0) AS cases,
       CASE WHEN least(r, c) > 1 THEN statistic END AS chi_square,
       CASE WHEN least(r, c) > 1 THEN (r - 1) * (c - 1) END AS degrees_of_freedom,
       CASE WHEN least(r, c) > 1 THEN sqrt(statistic / (total * (least(r, c) - 1))) END AS cramers_v
FROM factors LEFT JOIN tables USING (factor)
