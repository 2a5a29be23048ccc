SELECT *, CAST(rank() OVER (ORDER BY lines DESC) AS INTEGER) AS sort_pos
FROM (SELECT driver_action, count(*) AS lines FROM ${report_crash_causes} WHERE driver_action IS NOT NULL GROUP BY ALL)
