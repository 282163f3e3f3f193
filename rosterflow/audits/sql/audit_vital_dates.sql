-- uses: enrolled_months
SELECT bene_mbi_id, enroll_month, 'birth_date_missing' AS failure, bene_death_dt AS bene_death_date, file_name
FROM enrolled_months WHERE bene_brth_dt IS NULL
UNION ALL
SELECT bene_mbi_id, enroll_month, 'enrolled_after_death', bene_death_dt, file_name
FROM enrolled_months WHERE bene_death_dt < enroll_month
