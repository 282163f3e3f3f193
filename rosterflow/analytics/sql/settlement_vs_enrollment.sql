-- uses: settled_months, person_months
SELECT aco_id, performance_year, person_id, count(settled)::INTEGER AS settled_months,
    count(enrolled)::INTEGER AS enrolled_months, count(settled AND enrolled)::INTEGER AS common_months,
    CASE WHEN count(enrolled) = 0 THEN 'settlement_only' WHEN count(settled) = 0 THEN 'enrollment_only'
         WHEN common_months = count(*) THEN 'same' ELSE 'months_differ' END AS status
FROM (
    SELECT DISTINCT aco_id, performance_year, coalesce(crnt_num, bene_mbi_id) AS person_id, month, true AS settled
    FROM settled_months LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num)
FULL JOIN (
    SELECT aco_id, year(enroll_month)::VARCHAR AS performance_year, person_id, month(enroll_month) AS month,
        true AS enrolled
    FROM person_months) USING (aco_id, performance_year, person_id, month)
WHERE regexp_full_match(performance_year, '\d{4}')
    AND (aco_id, performance_year) IN (SELECT (aco_id, performance_year) FROM settlement_population)
GROUP BY aco_id, performance_year, person_id
