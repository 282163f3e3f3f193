-- uses: enrollment
SELECT current_bene_mbi_id, enrollment_start_date, enrollment_end_date, bene_member_month, enroll_flag,
    bene_first_name, bene_last_name, bene_sex_cd, bene_birth_date, bene_death_date, geo_ssa_cnty_cd_name,
    geo_ssa_state_name, state_county_cd, asg_status, hcc_version, file_name, file_date,
    [*COLUMNS('^hcc_col_')] AS hcc_cols,
    [*COLUMNS('^bene_rsk_r_scre_')] AS bene_rsk_r_scres,
    [assigned_before, assignment_type, bene_race_cd, lti_status, new_enrollee, partd_months] AS other_ints,
    [agdu_score, agnd_score, bene_psnyrs_dual, dem_agdu_score, dem_agnd_score, dem_dis_score, dem_esrd_score,
     dis_score, esrd_score] AS other_decimals
FROM enrollment
