SELECT coalesce(nullif(prim_contributory_cause, ''), 'No Data') AS prim_contributory_cause,
       coalesce(nullif(most_severe_injury, ''), 'No Data') AS most_severe_injury, count(*) AS crashes
FROM (
    SELECT * FROM ${crash_versions}
    WHERE seq_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revision DESC NULLS LAST, seq_no DESC) = 1
)
GROUP BY 1, 2
