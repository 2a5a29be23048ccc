WITH counts AS (
    SELECT driver_action, physical_condition, count(*) AS num_cases
    FROM ${build_incidents}
    WHERE driver_action IS NOT NULL AND physical_condition IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT driver_action, unnest((SELECT list(DISTINCT physical_condition) FROM counts)) AS physical_condition
    FROM (SELECT DISTINCT driver_action FROM counts)
)
SELECT driver_action, physical_condition, coalesce(num_cases, 0) AS num_cases,
       CAST(dense_rank() OVER (ORDER BY driver_action) AS INTEGER) AS row_pos,
       CAST(dense_rank() OVER (ORDER BY physical_condition) AS INTEGER) AS column_pos
FROM cells LEFT JOIN counts USING (driver_action, physical_condition)
