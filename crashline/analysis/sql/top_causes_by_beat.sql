SELECT *, crashes / sum(crashes) OVER (PARTITION BY beat_of_occurrence) AS share,
       CAST(rank() OVER (PARTITION BY beat_of_occurrence ORDER BY crashes DESC) AS INTEGER) AS cause_rank
FROM (
    SELECT coalesce(nullif(beat_of_occurrence, ''), 'No Data') AS beat_of_occurrence,
           coalesce(nullif(prim_contributory_cause, ''), 'No Data') AS prim_contributory_cause, count(*) AS crashes
    FROM crash_events
    GROUP BY 1, 2
)
QUALIFY cause_rank <= 3
