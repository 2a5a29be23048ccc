SELECT count(*) AS rows_written, count(*) AS rows_read, count(*) > 0 AS succeeded FROM ${build_incidents}
