SELECT file_id, status, count(entry) AS entries,
       count(*) FILTER (len(entry) < 56) AS short_entries, count(*) FILTER (len(entry) > 56) AS long_entries,
       coalesce(max(landed), 0) AS new_entries
FROM ${crash_file_status} AS files
LEFT JOIN ${crash_file_entries} AS entries USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS landed FROM ${first_file_crashes} GROUP BY ALL) AS firsts USING (file_id)
GROUP BY file_id, status
