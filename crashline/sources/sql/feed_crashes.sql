-- The non-empty entries of the crash feed, by name.
WITH entries AS (SELECT * FROM crash_feed WHERE len(entry) > 0)
SELECT * FROM ${named_entries}
