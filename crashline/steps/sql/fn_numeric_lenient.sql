SELECT crash_hour, count(*) AS row_count, hour_no AS parsed,
       coalesce(TRY_CAST(trunc(hour_no) AS INTEGER), -1) AS cleaned
FROM ${typed_crashes}
GROUP BY ALL
