-- The incidents of landing tables that hold just the export files.
WITH crash_events AS ${ingest_crash_files}, crash_people AS ${ingest_people_files}
SELECT * FROM ${build_incidents}
