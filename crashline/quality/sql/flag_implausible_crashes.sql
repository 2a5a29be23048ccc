SELECT row_id, rule
FROM (
    SELECT row_id, crashed_at IS NULL AS bad_date, NOT is_located AS not_located,
           hour_no < 0 OR hour_no >= 24 AS hour_range,
           hour_no >= 0 AND hour_no < 24 AND trunc(hour_no) <> hour(crashed_at) AS hour_mismatch,
           weekday_no <> dayofweek(crashed_at) + 1 AS weekday_mismatch,
           month_no <> month(crashed_at) AS month_mismatch,
           notified_at < crashed_at AS notified_early
    FROM ${typed_crashes}
) UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (row_id))))
WHERE is_broken
