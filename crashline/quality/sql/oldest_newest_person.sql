WITH kept AS (SELECT * FROM crash_people WHERE crash_date >= TIMESTAMP '2024-01-01')
(SELECT 'oldest' AS extreme, * FROM kept WHERE crash_date = (SELECT min(crash_date) FROM kept)
 ORDER BY ALL NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'newest', * FROM kept WHERE crash_date = (SELECT max(crash_date) FROM kept)
 ORDER BY ALL NULLS LAST LIMIT 1)
