-- Twelve rows per roster row of a placed file other than a settlement. Where a file lists an id more than
-- once, tie_break orders the rows by their values, greatest first and nulls last.
-- uses: stage_assigned, placed_files
SELECT COLUMNS(lambda name: name NOT LIKE 'enrollflag%' AND name NOT IN ('flags', 'conditions', 'scores')),
    flags[month_number] AS enroll_flag,
    (date_trunc('month', period_start_date) + to_months(month_number - 1))::DATE AS enroll_month
FROM (
    SELECT *, unnest(range(1, 13))::INTEGER AS month_number
    FROM (
        SELECT roster.*, report_year, period_start_date, period_end_date, priority,
            dense_rank() OVER (
                PARTITION BY file_name, bene_mbi_id
                ORDER BY [coalesce(x, -1e10) FOR x IN flags] DESC, bene_brth_dt DESC, bene_death_dt DESC,
                    esrd_score DESC, dis_score DESC, agdu_score DESC, agnd_score DESC,
                    [coalesce(x, -1e30) FOR x IN scores] DESC,
                    dem_esrd_score DESC, dem_dis_score DESC, dem_agdu_score DESC, dem_agnd_score DESC,
                    bene_hic_num DESC, bene_1st_name DESC, bene_last_name DESC, bene_sex_cd DESC,
                    geo_ssa_cnty_cd_name DESC, geo_ssa_state_name DESC, state_county_cd DESC, in_va_max DESC,
                    va_tin DESC, va_npi DESC, cba_flag DESC, assignment_type DESC, assigned_before DESC,
                    asg_status DESC, partd_months DESC, hcc_version DESC, new_enrollee DESC, lti_status DESC,
                    bene_race_cd DESC, bene_psnyrs_dual DESC, directory_name DESC,
                    [coalesce(x, -1e10) FOR x IN conditions] DESC) AS tie_break
        FROM (
            SELECT *, [*COLUMNS('^enrollflag')] AS flags, [*COLUMNS('^hcc_col_')] AS conditions,
                [*COLUMNS('^bene_rsk_r_scre_')] AS scores
            FROM stage_assigned WHERE alr_file_type != 'settlement') AS roster
        JOIN placed_files USING (file_name)))
