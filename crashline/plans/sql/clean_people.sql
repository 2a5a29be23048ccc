SELECT * EXCLUDE (form_date) FROM ${filled_people} WHERE form_date >= TIMESTAMP '2024-01-01'
