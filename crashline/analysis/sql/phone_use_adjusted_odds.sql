WITH strata AS (
    SELECT count(*) FILTER (cell_phone_use = 'Y' AND is_injured) AS a,
           count(*) FILTER (cell_phone_use = 'Y' AND NOT is_injured) AS b,
           count(*) FILTER (cell_phone_use = 'N' AND is_injured) AS c,
           count(*) FILTER (cell_phone_use = 'N' AND NOT is_injured) AS d,
           count(*) AS n
    FROM ${graded_incidents}
    WHERE cell_phone_use IN ('Y', 'N')
    GROUP BY crash_hour, weather_condition, lighting_condition
)
SELECT CAST(coalesce(sum(a), 0) AS BIGINT) AS phone_injured, CAST(coalesce(sum(b), 0) AS BIGINT) AS phone_unhurt,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS other_injured, CAST(coalesce(sum(d), 0) AS BIGINT) AS other_unhurt,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM strata
