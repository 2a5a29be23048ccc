-- The entries of the crash feed that may replace a stored row.
SELECT * EXCLUDE (received_at, entry) FROM ${feed_crashes} WHERE len(entry) >= 56 AND row_id IS NOT NULL
