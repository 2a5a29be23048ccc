SELECT * FROM crash_people
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM ${feed_people} WHERE crash_date IS NOT NULL
