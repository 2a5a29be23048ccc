-- Landed crashes with their dates and numbers also as typed columns, which are null where unreadable.
WITH numbers AS (
    SELECT *, list_transform(
        [latitude, longitude, crash_hour, crash_day_of_week, crash_month, injuries_total, injuries_fatal],
        lambda raw: CASE WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND isfinite(TRY_CAST(raw AS DOUBLE)) THEN TRY_CAST(raw AS DOUBLE) END) AS numbers,
        list_transform(
            [crash_date, date_police_notified],
            lambda raw: CASE WHEN raw NOT LIKE '0000%'
                              AND regexp_full_match(raw, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
                             THEN TRY_CAST(raw AS TIMESTAMP) END) AS dates
    FROM crash_events
)
SELECT * EXCLUDE (numbers, dates),
       numbers[1] AS lat, numbers[2] AS lon, numbers[3] AS hour_no, numbers[4] AS weekday_no,
       numbers[5] AS month_no, numbers[6] AS reported_injured, numbers[7] AS reported_fatal,
       dates[1] AS crashed_at, dates[2] AS notified_at,
       coalesce(abs(lat) < 85 AND abs(lon) < 180 AND lat NOT IN (0, -1) AND lon NOT IN (0, -1), false) AS is_located
FROM numbers
