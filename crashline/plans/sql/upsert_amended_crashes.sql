SELECT * EXCLUDE (revision) FROM ${crash_versions}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revision DESC NULLS LAST, seq_no DESC NULLS LAST) = 1
