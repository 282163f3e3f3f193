-- uses: enrolled_months
SELECT bene_mbi_id AS current_bene_mbi_id, enroll_month AS enrollment_start_date,
    last_day(enroll_month) AS enrollment_end_date, strftime(enroll_month, '%Y%m') AS bene_member_month, enroll_flag,
    bene_1st_name AS bene_first_name, bene_last_name, bene_sex_cd, bene_brth_dt AS bene_birth_date,
    bene_death_dt AS bene_death_date, geo_ssa_cnty_cd_name, geo_ssa_state_name, state_county_cd, assignment_type,
    assigned_before, asg_status, partd_months, hcc_version, COLUMNS('^hcc_col_'), COLUMNS('^bene_rsk_|_score$'),
    new_enrollee, lti_status, bene_race_cd, bene_psnyrs_dual, file_name, period_end_date AS file_date
FROM enrolled_months
