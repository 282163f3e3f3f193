-- uses: year_end_conditions, top_care
SELECT person_id, calendar_year, condition_number, hcc_version, aco_id, top_tin AS practice
FROM year_end_conditions
JOIN (
    SELECT person_id, calendar_year + 1 AS calendar_year, condition_number, hcc_version
    FROM year_end_conditions WHERE flag = 1) USING (person_id, calendar_year, condition_number, hcc_version)
LEFT JOIN top_care USING (bene_mbi_id, delivery_id)
WHERE flag = 0
