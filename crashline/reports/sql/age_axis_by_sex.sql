SELECT *, CAST(rank() OVER (PARTITION BY sex ORDER BY age) AS INTEGER) AS axis_pos
FROM (SELECT DISTINCT sex, age FROM ${report_age_sex_injury})
