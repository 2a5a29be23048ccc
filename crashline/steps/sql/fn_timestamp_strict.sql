WITH forms AS (SELECT crash_date AS raw, count(*) AS row_count, crash_date FROM people_feed GROUP BY ALL)
SELECT raw AS crash_date, row_count, parsed.crash_date AS parsed FROM ${parsed_forms} AS parsed
