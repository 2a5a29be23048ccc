SELECT *, CAST(rank() OVER (ORDER BY weather_condition, lighting_condition) AS INTEGER) AS sort_pos
FROM (SELECT weather_condition, lighting_condition, count(*) AS num_crashes FROM ${build_incidents} GROUP BY ALL)
