-- The typed assignable beneficiaries.
-- uses: file_names
SELECT
    bene_mbi_id, bene_hic_num, bene_1st_name, bene_last_name, bene_sex_cd,
    CASE WHEN regexp_full_match(COLUMNS('^(bene_.*_dt)$'), ' *\d\d?/\d\d?/\d{4} *')
         THEN try_strptime(trim(COLUMNS('^(bene_.*_dt)$'), ' '), '%m/%d/%Y')::DATE END AS "\1",
    va_selection_only,
    directory_name, file_name, file_type, file_period, performance_year, iteration, alr_file_type, delivery_id
FROM raw_assignable LEFT JOIN file_names USING (file_name)
