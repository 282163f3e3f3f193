-- uses: enrolled_months, id_crosswalk
SELECT coalesce(crnt_num, bene_mbi_id) AS person_id, enroll_month, count(*) AS id_count,
    min(bene_mbi_id) AS first_mbi, max(bene_mbi_id) AS last_mbi
FROM enrolled_months LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num
WHERE bene_mbi_id IS NOT NULL
GROUP BY ALL
HAVING id_count > 1
