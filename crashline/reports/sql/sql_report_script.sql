WITH incidents AS MATERIALIZED ${build_incidents}, keyed (statement_no, number_key, key_1, key_2, key_3) AS (
    SELECT 1, CAST(crash_hour AS DOUBLE), NULL, NULL, NULL FROM incidents
    UNION ALL
    SELECT 2, age, sex, injury_classification, NULL FROM incidents WHERE sex IN ('M', 'F') AND age <> -1
    UNION ALL
    SELECT 3, NULL, safety_equipment, airbag_deployed, injury_classification
    FROM incidents WHERE injury_classification IS NOT NULL
    UNION ALL
    SELECT 4, NULL, weather_condition, lighting_condition, NULL FROM incidents
    UNION ALL
    SELECT 5, NULL, prim_contributory_cause, driver_action, physical_condition FROM incidents
    UNION ALL
    SELECT 6, NULL, cell_phone_use, NULL, NULL FROM incidents
)
SELECT *, count(*) AS cases FROM keyed GROUP BY ALL
UNION ALL
SELECT 7, NULL, NULL, NULL, NULL, count(*) FROM incidents
