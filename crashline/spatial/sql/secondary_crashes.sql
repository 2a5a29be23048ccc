SELECT row_id, count(*) OVER (PARTITION BY row_id) AS candidates, other_id AS primary_row_id,
       gap // 1000000 AS gap_seconds, distance AS distance_m
FROM ${crashes_within_an_hour}
WHERE gap > 0 AND distance <= 250
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap, other_id) = 1
