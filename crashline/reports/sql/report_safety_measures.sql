SELECT *, CAST(dense_rank() OVER (ORDER BY safety_equipment, airbag_deployed) AS INTEGER) AS sort_pos
FROM (
    SELECT safety_equipment, airbag_deployed, injury_classification, count(*) AS cases
    FROM ${build_incidents}
    GROUP BY ALL
)
WHERE injury_classification IS NOT NULL
