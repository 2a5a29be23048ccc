SELECT crash_date, count(*) AS row_count, crashed_at AS parsed FROM ${typed_crashes} GROUP BY ALL
