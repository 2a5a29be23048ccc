SELECT seq_no, CASE WHEN coalesce(len(entry), 0) = 0 THEN 'quarantined'
                    WHEN seq_no IN (SELECT seq_no FROM ${land_new_crashes}) THEN 'landed'
                    ELSE 'skipped' END AS outcome
FROM crash_feed
