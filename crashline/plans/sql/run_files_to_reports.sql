WITH incidents AS MATERIALIZED ${incidents_from_files}, keyed (report, number_key, key_1, key_2, key_3) AS (
    SELECT 'report_time_of_day', CAST(crash_hour AS DOUBLE), NULL, NULL, NULL FROM incidents
    UNION ALL
    SELECT 'report_age_sex_injury', age, sex, injury_classification, NULL
    FROM incidents WHERE sex IN ('M', 'F') AND age <> -1
    UNION ALL
    SELECT 'report_safety_measures', NULL, safety_equipment, airbag_deployed, injury_classification
    FROM incidents WHERE injury_classification IS NOT NULL
    UNION ALL
    SELECT 'report_environment', NULL, weather_condition, lighting_condition, NULL FROM incidents
    UNION ALL
    SELECT 'report_crash_causes', NULL, prim_contributory_cause, driver_action, physical_condition FROM incidents
    UNION ALL
    SELECT 'report_cell_phone', NULL, cell_phone_use, NULL, NULL FROM incidents
)
SELECT *, count(*) AS cases FROM keyed GROUP BY ALL
