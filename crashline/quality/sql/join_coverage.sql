WITH landed AS (
    SELECT 'crash_events' AS table_name, crash_record_id, coalesce(crash_date >= '2024-01-01T00:00:00', false) AS passes
    FROM crash_events
    UNION ALL
    SELECT 'crash_people', crash_record_id, coalesce(crash_date >= TIMESTAMP '2024-01-01', false) FROM crash_people
), partners AS (
    SELECT CASE table_name WHEN 'crash_events' THEN 'crash_people' ELSE 'crash_events' END AS table_name,
           crash_record_id, bool_or(passes) AS partner_passes
    FROM landed
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN NOT passes THEN 'cut_off' WHEN crash_record_id IS NULL THEN 'null_id'
                   WHEN partner_passes THEN 'matched' WHEN NOT partner_passes THEN 'partner_cut_off'
                   ELSE 'no_partner' END AS outcome
    FROM landed LEFT JOIN partners USING (table_name, crash_record_id)
), lines AS (
    SELECT table_name, unnest(['cut_off', 'null_id', 'matched', 'partner_cut_off', 'no_partner']) AS outcome
    FROM (SELECT unnest(['crash_events', 'crash_people']) AS table_name)
)
SELECT table_name, outcome, count(passes) AS row_count, count(DISTINCT crash_record_id) AS id_count
FROM lines LEFT JOIN judged USING (table_name, outcome)
GROUP BY ALL
