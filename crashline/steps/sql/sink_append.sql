SELECT seq_no, CASE WHEN crash_date IS NULL THEN 'quarantined' ELSE 'landed' END AS outcome FROM ${feed_people}
