SELECT seq_no, * EXCLUDE (seq_no, received_at, entry) FROM ${feed_crashes}
