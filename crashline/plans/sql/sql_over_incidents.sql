SELECT injury_classification, count(*) AS cases, count(DISTINCT crash_record_id) AS crashes,
       avg(age) FILTER (age <> -1) AS mean_age
FROM ${build_incidents}
GROUP BY ALL
