-- Cleaned crashes before any cutoff, with the raw date that the cutoff compares.
SELECT crash_record_id,
       crashed_at AS crash_date,
       coalesce(TRY_CAST(trunc(hour_no) AS INTEGER), -1) AS crash_hour,
       coalesce(nullif(weather_condition, ''), 'No Data') AS weather_condition,
       coalesce(nullif(lighting_condition, ''), 'No Data') AS lighting_condition,
       coalesce(nullif(prim_contributory_cause, ''), 'No Data') AS prim_contributory_cause,
       coalesce(nullif(location, ''), 'No Data') AS location,
       coalesce(lat, -1) AS latitude,
       coalesce(lon, -1) AS longitude,
       typed.crash_date AS raw_date
FROM ${typed_crashes} AS typed
