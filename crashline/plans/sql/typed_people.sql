-- Landed people with their age also as a number, which is null where unreadable.
SELECT *, CASE WHEN regexp_full_match(age, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS age_no
FROM crash_people
