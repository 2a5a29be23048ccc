-- The first entry of each row_id in the crash feed.
SELECT * FROM ${feed_crashes}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq_no) = 1
