WITH delays AS (
    SELECT CAST(year(crashed_at) AS INTEGER) AS crash_year, coalesce(nullif(report_type, ''), 'No Data') AS report_type,
           count(*) AS crashes, list_sort(list((epoch_us(notified_at) - epoch_us(crashed_at)) // 1000000)) AS sorted
    FROM ${typed_crashes}
    WHERE notified_at >= crashed_at
    GROUP BY 1, 2
)
SELECT crash_year, report_type, crashes, sorted[(crashes * 50 + 99) // 100] AS p50_seconds,
       sorted[(crashes * 90 + 99) // 100] AS p90_seconds, sorted[(crashes * 99 + 99) // 100] AS p99_seconds,
       sorted[crashes] AS max_seconds
FROM delays
