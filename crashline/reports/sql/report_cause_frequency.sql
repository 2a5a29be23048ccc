SELECT *, CAST(rank() OVER (ORDER BY num_combinations DESC) AS INTEGER) AS sort_pos
FROM (
    SELECT prim_contributory_cause, count(*) AS num_combinations, CAST(sum(num_cases) AS BIGINT) AS num_cases
    FROM ${report_crash_causes}
    GROUP BY ALL
)
