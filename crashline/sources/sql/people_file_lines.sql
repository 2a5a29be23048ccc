-- The non-empty records of each CSV export as lists of fields; line 0 is the header.
WITH files AS (
    SELECT file_id, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM people_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM files
)
SELECT file_id, line_no,
       list_transform(
           regexp_extract_all(',' || line, ',(?:"[^"]*"|[^",])*'),
           lambda field: CASE WHEN starts_with(field, ',"') THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
       ) AS fields
FROM lines
