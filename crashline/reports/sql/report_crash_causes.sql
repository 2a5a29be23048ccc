SELECT *, CAST(rank() OVER (
    ORDER BY prim_contributory_cause, driver_action NULLS LAST, physical_condition NULLS LAST) AS INTEGER) AS sort_pos
FROM (
    SELECT prim_contributory_cause, driver_action, physical_condition, count(*) AS num_cases
    FROM ${build_incidents}
    GROUP BY ALL
)
