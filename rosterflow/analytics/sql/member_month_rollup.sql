-- uses: person_months
SELECT CASE grouping(aco_id, calendar_year, enroll_flag)
           WHEN 0 THEN 'type' WHEN 1 THEN 'year' WHEN 3 THEN 'aco' ELSE 'all' END AS level,
    aco_id, calendar_year, enroll_flag, count(*) AS member_months, count(DISTINCT person_id) AS persons,
    count(*) / 12 AS person_years
FROM (SELECT *, year(enroll_month)::INTEGER AS calendar_year FROM person_months)
GROUP BY ROLLUP (aco_id, calendar_year, enroll_flag)
HAVING count(*) > 0
