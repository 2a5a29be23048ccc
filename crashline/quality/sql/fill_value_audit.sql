WITH cells AS (
    SELECT 'crash_events' AS table_name, unnest([
        {'column_name': 'crash_date', 'raw': crash_date, 'is_unreadable': crashed_at IS NULL, 'is_fill': false},
        row('crash_hour', crash_hour, TRY_CAST(trunc(hour_no) AS INTEGER) IS NULL, trunc(hour_no) = -1),
        row('weather_condition', weather_condition, false, weather_condition = 'No Data'),
        row('lighting_condition', lighting_condition, false, lighting_condition = 'No Data'),
        row('prim_contributory_cause', prim_contributory_cause, false, prim_contributory_cause = 'No Data'),
        row('location', location, false, location = 'No Data'),
        row('latitude', latitude, lat IS NULL, lat = -1),
        row('longitude', longitude, lon IS NULL, lon = -1)], recursive := true)
    FROM ${typed_crashes} WHERE crash_date >= '2024-01-01T00:00:00'
    UNION ALL
    SELECT 'crash_people', unnest([
        {'column_name': 'age', 'raw': age, 'is_unreadable': age_no IS NULL, 'is_fill': age_no = -1},
        row('sex', sex, false, sex = 'No Data'),
        row('injury_classification', injury_classification, false, injury_classification = 'No Data'),
        row('safety_equipment', safety_equipment, false, safety_equipment = 'No Data'),
        row('airbag_deployed', airbag_deployed, false, airbag_deployed = 'No Data'),
        row('driver_action', driver_action, false, driver_action = 'No Data'),
        row('physical_condition', physical_condition, false, physical_condition = 'No Data'),
        row('cell_phone_use', cell_phone_use, false, cell_phone_use = 'No Data')], recursive := true)
    FROM ${typed_people} WHERE crash_date >= TIMESTAMP '2024-01-01'
), columns AS (
    SELECT CASE table_name WHEN 'clean_crashes' THEN 'crash_events' ELSE 'crash_people' END AS table_name, column_name
    FROM ${validate_cleaned_tables}
    WHERE nullable
)
SELECT table_name, column_name, count(is_unreadable) AS row_count, count(is_unreadable) - count(raw) AS nulls,
       count(*) FILTER (raw = '') AS empties, count(*) FILTER (raw <> '' AND is_unreadable) AS unreadable,
       count(*) FILTER (is_fill) AS look_filled
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
