SELECT row_id, seq_no, crash_record_id, crash_date FROM ${first_feed_crashes}
