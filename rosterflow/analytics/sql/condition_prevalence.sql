-- uses: year_end_conditions
SELECT aco_id, calendar_year, hcc_version, condition_number, count(*) AS persons_known,
    count(*) FILTER (flag = 1) AS persons_with, persons_with / persons_known AS prevalence
FROM year_end_conditions
WHERE flag IS NOT NULL
GROUP BY ALL
