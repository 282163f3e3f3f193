-- uses: person_records
SELECT person_id, enroll_month, bene_mbi_id, aco_id, enroll_flag, file_name
FROM person_records
WHERE person_id IS NOT NULL
