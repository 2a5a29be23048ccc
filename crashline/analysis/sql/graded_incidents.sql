-- The incidents with a graded injury, and whether that grade means injured.
SELECT *, injury_classification <> 'NONE' AS is_injured
FROM ${build_incidents}
WHERE injury_classification IN ('NONE', 'POSSIBLE', 'MINOR', 'SERIOUS', 'FATAL')
