WITH on_blocks AS (
    SELECT *, CASE WHEN street_name <> '' AND regexp_full_match(street_no, '\d{1,9}')
                   THEN CAST(street_no AS BIGINT) // 100 END AS block_no
    FROM ${typed_crashes}
), centres AS (
    SELECT street_name, block_no, count(*) AS donors, median(lat) AS latitude, median(lon) AS longitude
    FROM on_blocks
    WHERE is_located
    GROUP BY street_name, block_no
)
SELECT row_id, coalesce(donors, 0) AS donors, centres.latitude, centres.longitude
FROM on_blocks LEFT JOIN centres USING (street_name, block_no)
WHERE NOT is_located
