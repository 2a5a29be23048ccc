SELECT *, CAST(dense_rank() OVER (ORDER BY age, sex) AS INTEGER) AS sort_pos
FROM (
    SELECT age, CASE WHEN age = 0 THEN '0.0' ELSE CAST(age AS VARCHAR) END AS age_label,
           sex, injury_classification, count(*) AS cases
    FROM ${build_incidents}
    WHERE sex IN ('M', 'F') AND age <> -1
    GROUP BY ALL
)
