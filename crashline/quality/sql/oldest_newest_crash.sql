WITH kept AS (SELECT * FROM crash_events WHERE crash_date >= '2024-01-01T00:00:00')
(SELECT 'oldest' AS extreme, * FROM kept ORDER BY crash_date, row_id LIMIT 1)
UNION ALL
(SELECT 'newest', * FROM kept ORDER BY crash_date DESC, row_id LIMIT 1)
