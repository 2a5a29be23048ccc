-- The people feed with parsed dates.
WITH forms AS (SELECT * FROM people_feed)
SELECT * FROM ${parsed_forms}
