-- The typed drop-outs.
-- uses: file_names
SELECT
    bene_mbi_id, bene_hic_num, bene_1st_name, bene_last_name, bene_sex_cd,
    CASE WHEN regexp_full_match(COLUMNS('^(bene_.*_dt)$'), ' *\d\d?/\d\d?/\d{4} *')
         THEN try_strptime(trim(COLUMNS('^(bene_.*_dt)$'), ' '), '%m/%d/%Y')::DATE END AS "\1",
    CASE WHEN regexp_full_match(COLUMNS('^(.*_r0\d)$'), ' *[+-]?\d+ *')
         THEN try_cast(trim(COLUMNS('^(.*_r0\d)$'), ' ') AS INTEGER) END AS "\1",
    directory_name, file_name, file_type, file_period, performance_year, iteration, alr_file_type, delivery_id
FROM raw_turnover LEFT JOIN file_names USING (file_name)
