-- uses: enrolled_months, id_crosswalk
SELECT bene_mbi_id, enroll_month, coalesce(crnt_num, bene_mbi_id) AS person_id, hops IS NOT NULL AS retired
FROM enrolled_months LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num
