SELECT 'crash_events' AS table_name, count(*) AS total_rows, count(kept) AS rows_since_cutoff,
       min(kept) AS oldest_date, max(kept) AS newest_date
FROM (SELECT CASE WHEN crash_date >= '2024-01-01T00:00:00' THEN crash_date END AS kept FROM crash_events)
UNION ALL
SELECT 'crash_people', count(*), count(kept),
       strftime(min(kept), '%Y-%m-%dT%H:%M:%S'), strftime(max(kept), '%Y-%m-%dT%H:%M:%S')
FROM (SELECT CASE WHEN crash_date >= TIMESTAMP '2024-01-01' THEN crash_date END AS kept FROM crash_people)
