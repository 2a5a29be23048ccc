SELECT CAST(dayofweek(crashes.crash_date) + 1 AS INTEGER) AS weekday, crash_hour, count(*) AS crashes,
       count(*) FILTER (injured > 0) AS injury_crashes, count(*) FILTER (killed > 0) AS fatal_crashes,
       count(*) FILTER (injured > 0) / count(*) AS injury_share
FROM ${clean_crashes} AS crashes LEFT JOIN ${crash_outcome_summary} AS outcomes USING (crash_record_id)
GROUP BY ALL
