WITH crash_people AS ${feed_people}
SELECT prim_contributory_cause, injury_classification, count(*) AS num_cases
FROM ${clean_people} AS people LEFT JOIN ${clean_crashes} AS crashes USING (crash_record_id)
GROUP BY ALL
