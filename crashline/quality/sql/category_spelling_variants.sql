SELECT column_name, raw AS spelling, row_count,
       first_value(raw) OVER variants AS usual_spelling, first_value(row_count) OVER variants AS usual_count
FROM ${raw_value_counts}
WHERE raw <> '' AND column_name IN (
    'weather_condition', 'lighting_condition', 'prim_contributory_cause', 'sex', 'injury_classification',
    'safety_equipment', 'airbag_deployed', 'driver_action', 'physical_condition', 'cell_phone_use')
WINDOW variants AS (PARTITION BY column_name, upper(replace(trim(raw, ' '), 'ß', 'SS')) ORDER BY row_count DESC, raw)
QUALIFY spelling <> usual_spelling
