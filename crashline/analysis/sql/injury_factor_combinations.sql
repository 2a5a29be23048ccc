WITH graded AS MATERIALIZED ${graded_incidents}, combinations AS (
    SELECT weather_condition, lighting_condition, prim_contributory_cause, safety_equipment, driver_action,
           physical_condition, cell_phone_use, count(*) AS cases, count(*) FILTER (is_injured) AS injured
    FROM graded
    GROUP BY CUBE (weather_condition, lighting_condition, prim_contributory_cause, safety_equipment, driver_action,
                   physical_condition, cell_phone_use)
), listed AS (
    SELECT *, list_value(*COLUMNS(* EXCLUDE (cases, injured))) AS fixed FROM combinations
)
SELECT * EXCLUDE (cases, injured, fixed), CAST(list_count(fixed) AS INTEGER) AS factors, cases, injured,
       injured / cases / (SELECT avg(CAST(is_injured AS INTEGER)) FROM graded) AS lift
FROM listed
WHERE list_count(fixed) > 0 AND NOT list_contains(fixed, 'No Data')
  AND injured > 0 AND injured * 100 >= (SELECT count(*) FROM graded WHERE is_injured)
