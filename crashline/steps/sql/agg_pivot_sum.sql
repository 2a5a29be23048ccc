PIVOT (SELECT driver_action, physical_condition FROM ${build_incidents} WHERE injury_classification IS NOT NULL)
ON physical_condition USING count(*) GROUP BY driver_action
