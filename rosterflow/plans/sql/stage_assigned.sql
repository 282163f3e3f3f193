-- The typed roster.
-- uses: file_names
SELECT
    bene_mbi_id, bene_hic_num, bene_1st_name, bene_last_name, bene_sex_cd,
    CASE WHEN regexp_full_match(COLUMNS('^(bene_.*_dt)$'), ' *\d\d?/\d\d?/\d{4} *')
         THEN try_strptime(trim(COLUMNS('^(bene_.*_dt)$'), ' '), '%m/%d/%Y')::DATE END AS "\1",
    geo_ssa_cnty_cd_name, geo_ssa_state_name, state_county_cd, va_tin, va_npi, asg_status, hcc_version,
    CASE WHEN regexp_full_match(COLUMNS('^(in_va_max|cba_flag|assign.*|partd_months)$'), ' *[+-]?\d+ *')
         THEN try_cast(trim(COLUMNS('^(in_va_max|cba_flag|assign.*|partd_months)$'), ' ') AS INTEGER) END AS "\1",
    CASE WHEN regexp_full_match(COLUMNS('^(enrollflag.*|hcc_col_.*)$'), ' *[+-]?\d+ *')
         THEN try_cast(trim(COLUMNS('^(enrollflag.*|hcc_col_.*)$'), ' ') AS INTEGER) END AS "\1",
    CASE WHEN regexp_full_match(COLUMNS('^(new_enrollee|lti_status|bene_race_cd)$'), ' *[+-]?\d+ *')
         THEN try_cast(trim(COLUMNS('^(new_enrollee|lti_status|bene_race_cd)$'), ' ') AS INTEGER) END AS "\1",
    CASE WHEN regexp_full_match(COLUMNS('^(bene_rsk.*|.*_score|bene_psnyrs_dual)$'),
                                ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(trim(COLUMNS('^(bene_rsk.*|.*_score|bene_psnyrs_dual)$'), ' ') AS DECIMAL(38, 14)) END AS "\1",
    directory_name, file_name, file_type, file_period, performance_year, iteration, alr_file_type, delivery_id
FROM raw_assigned LEFT JOIN file_names USING (file_name)
