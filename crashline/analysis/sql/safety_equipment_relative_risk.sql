WITH counts AS (
    SELECT airbag_deployed, safety_equipment, count(*) AS cases,
           count(*) FILTER (injury_classification IN ('SERIOUS', 'FATAL')) AS severe
    FROM ${graded_incidents}
    GROUP BY ALL
)
SELECT *, severe / cases AS severe_rate,
       severe / cases / nullif(
           max(severe / cases) FILTER (safety_equipment = 'NONE') OVER (PARTITION BY airbag_deployed), 0
       ) AS relative_risk
FROM counts
