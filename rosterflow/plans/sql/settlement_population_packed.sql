-- uses: settlement_population
SELECT bene_mbi_id, file_name, performance_year, delivery_id, aco_id, t_stamp, is_latest_delivery, report_year,
    period_start_date, period_end_date, top_tin, tin_em_count, top_npi, npi_em_count,
    [*COLUMNS('^enrollflag\d')] AS enrollflags,
    [*COLUMNS('^hcc_col_')] AS hcc_cols,
    [*COLUMNS('^bene_rsk_r_scre_')] AS bene_rsk_r_scres,
    [alr_file_type, asg_status, bene_1st_name, bene_hic_num, bene_last_name, bene_sex_cd, directory_name,
     file_period, file_type, geo_ssa_cnty_cd_name, geo_ssa_state_name, hcc_version, iteration, state_county_cd,
     va_npi, va_selection_only, va_tin] AS other_strings,
    [adi_natrank, assigned_before, assignment_type, bene_dual_status, bene_lis_status, bene_race_cd, cba_flag,
     in_va_max, lti_status, new_enrollee, partd_months] AS other_ints,
    [agdu_score, agnd_score, bene_psnyrs, bene_psnyrs_dual, bene_psnyrs_lis_dual, dem_agdu_score, dem_agnd_score,
     dem_dis_score, dem_esrd_score, dis_score, esrd_score] AS other_decimals,
    [bene_brth_dt, bene_death_dt] AS other_dates
FROM settlement_population
