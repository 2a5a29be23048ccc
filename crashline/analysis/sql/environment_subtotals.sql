SELECT CAST(grouping(weather_condition, lighting_condition, injury_classification) AS INTEGER) AS rolled_up,
       weather_condition, lighting_condition, injury_classification,
       count(*) AS cases, count(DISTINCT crash_record_id) AS crashes
FROM ${build_incidents}
GROUP BY CUBE (weather_condition, lighting_condition, injury_classification)
HAVING count(*) > 0
