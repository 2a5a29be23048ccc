SELECT * FROM ${clean_crashes} AS crashes LEFT JOIN ${clean_people} AS people USING (crash_record_id)
