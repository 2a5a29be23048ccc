WITH counts AS (
    SELECT 'clean_crashes' AS table_name, *
    FROM (SELECT count(*) AS rows_checked, count(COLUMNS(*)) FROM ${clean_crashes})
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (rows_checked))))
    UNION ALL
    SELECT 'clean_people', *
    FROM (SELECT count(*) AS rows_checked, count(COLUMNS(*)) FROM ${clean_people})
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (rows_checked))))
)
SELECT table_name, column_name,
       CASE WHEN column_name = 'crash_date' THEN 'datetime' WHEN column_name = 'crash_hour' THEN 'integer'
            WHEN column_name IN ('latitude', 'longitude', 'age') THEN 'float' ELSE 'string' END AS declared_type,
       column_name <> 'crash_record_id' AS nullable, rows_checked, rows_checked - filled AS null_rows,
       nullable OR null_rows = 0 AS passed
FROM counts
