SELECT *, count(*) AS copies FROM crash_people GROUP BY ALL HAVING count(*) > 1
