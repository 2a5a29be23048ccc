SELECT coalesce(phone, 'Unknown') AS cell_phone_use, num_cases,
       CAST(rank() OVER (ORDER BY phone NULLS LAST) AS INTEGER) AS sort_pos
FROM (SELECT cell_phone_use AS phone, count(*) AS num_cases FROM ${build_incidents} GROUP BY ALL)
