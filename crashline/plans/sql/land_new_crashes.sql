SELECT *, CAST(NULL AS BIGINT) AS seq_no FROM crash_events
UNION ALL
SELECT * EXCLUDE (received_at, entry) FROM ${first_feed_crashes} AS delivered
WHERE NOT EXISTS (SELECT 1 FROM crash_events AS kept WHERE kept.row_id IS NOT DISTINCT FROM delivered.row_id)
