-- How often each value, null included, occurs in each text column of the landed tables.
SELECT 'crash_events' AS table_name, column_name, raw, count(*) AS row_count
FROM crash_events UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
UNION ALL
SELECT 'crash_people', column_name, raw, count(*)
FROM (SELECT * EXCLUDE (crash_date) FROM crash_people) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
