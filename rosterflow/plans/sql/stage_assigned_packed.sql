-- uses: stage_assigned
SELECT bene_mbi_id, bene_hic_num, bene_1st_name, bene_last_name, bene_sex_cd, bene_brth_dt, bene_death_dt,
    hcc_version, file_name, file_type, file_period, performance_year, iteration, alr_file_type, delivery_id,
    [*COLUMNS('^enrollflag\d')] AS enrollflags,
    [*COLUMNS('^hcc_col_')] AS hcc_cols,
    [*COLUMNS('^bene_rsk_r_scre_')] AS bene_rsk_r_scres,
    [asg_status, directory_name, geo_ssa_cnty_cd_name, geo_ssa_state_name, state_county_cd, va_npi,
     va_tin] AS other_strings,
    [assigned_before, assignment_type, bene_race_cd, cba_flag, in_va_max, lti_status, new_enrollee,
     partd_months] AS other_ints,
    [agdu_score, agnd_score, bene_psnyrs_dual, dem_agdu_score, dem_agnd_score, dem_dis_score, dem_esrd_score,
     dis_score, esrd_score] AS other_decimals
FROM stage_assigned
