SELECT * EXCLUDE (raw_date) FROM ${filled_crashes} WHERE raw_date >= '2024-01-01T00:00:00'
