SELECT *, CAST(rank() OVER (ORDER BY crash_hour) AS INTEGER) AS sort_pos
FROM (SELECT crash_hour, count(*) AS num_crashes FROM ${build_incidents} GROUP BY ALL)
