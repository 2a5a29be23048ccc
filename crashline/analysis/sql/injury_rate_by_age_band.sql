WITH rates AS (
    SELECT CAST(least(floor(age / 10) * 10, 80) AS INTEGER) AS age_band, sex, count(*) AS cases,
           count(*) FILTER (is_injured) AS injured, count(*) FILTER (is_injured) / count(*) AS injury_rate
    FROM ${graded_incidents}
    WHERE sex IN ('M', 'F') AND age >= 0
    GROUP BY ALL
), wilson AS (
    SELECT *, injury_rate + 1.96 ^ 2 / (2 * cases) AS centre, 1 + 1.96 ^ 2 / cases AS scale,
           1.96 * sqrt(injury_rate * (1 - injury_rate) / cases + 1.96 ^ 2 / (4 * cases ^ 2)) AS reach
    FROM rates
)
SELECT * EXCLUDE (centre, scale, reach),
       CASE WHEN injured = 0 THEN 0 ELSE (centre - reach) / scale END AS rate_low,
       CASE WHEN injured = cases THEN 1 ELSE (centre + reach) / scale END AS rate_high
FROM wilson
