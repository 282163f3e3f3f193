-- arg_max passes over null values.
-- uses: person_records
SELECT person_id, arg_max(bene_1st_name, enroll_month) AS bene_first_name,
    arg_max(bene_last_name, enroll_month) AS bene_last_name, arg_max(bene_sex_cd, enroll_month) AS bene_sex_cd,
    arg_max(bene_brth_dt, enroll_month) AS bene_birth_date, arg_max(bene_death_dt, enroll_month) AS bene_death_date,
    arg_max(state_county_cd, enroll_month) AS state_county_cd, arg_max(aco_id, enroll_month) AS aco_id,
    min(enroll_month) AS first_month, max(enroll_month) AS last_month, count(*) AS member_months,
    count(DISTINCT bene_mbi_id) AS listed_ids, count(DISTINCT bene_brth_dt) AS birth_dates
FROM person_records
WHERE person_id IS NOT NULL
GROUP BY person_id
