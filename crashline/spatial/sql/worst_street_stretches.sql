WITH addressed AS (
    SELECT street_name, CAST(street_no AS BIGINT) AS from_no, most_severe_injury IN ('SERIOUS', 'FATAL') AS is_severe
    FROM crash_events
    WHERE street_name <> '' AND regexp_full_match(street_no, '\d{1,9}')
), stretches AS (
    SELECT street_name, from_no, from_no + 499 AS to_no, count(*) OVER stretch AS crashes,
           count(*) FILTER (is_severe) OVER stretch AS severe_crashes,
           count(*) OVER (PARTITION BY street_name) AS street_crashes
    FROM addressed
    WINDOW stretch AS (PARTITION BY street_name ORDER BY from_no RANGE BETWEEN CURRENT ROW AND 499 FOLLOWING)
)
SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY street_name ORDER BY crashes DESC, from_no) = 1
