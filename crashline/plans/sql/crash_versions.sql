-- The stored row and the accepted amendments of each crash, with updated_at as a number.
SELECT *, CASE WHEN regexp_full_match(updated_at, '\d{1,18}') THEN CAST(updated_at AS BIGINT) END AS revision
FROM (SELECT * FROM crash_events UNION ALL BY NAME SELECT * FROM ${feed_amendments})
