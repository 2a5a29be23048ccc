-- The rows of `forms`, with crash_date as a timestamp, or null where it is not a valid date.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(crash_date, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AaPp][Mm]')
          AND NOT contains(crash_date, '/0000 ')
         THEN try_strptime(upper(crash_date), '%m/%d/%Y %I:%M:%S %p') END AS crash_date)
FROM forms
