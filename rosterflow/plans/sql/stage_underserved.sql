-- The typed underserved measures.
-- uses: file_names
SELECT
    bene_mbi_id,
    CASE WHEN regexp_full_match(COLUMNS('^(adi_natrank|.*_status)$'), ' *[+-]?\d+ *')
         THEN try_cast(trim(COLUMNS('^(adi_natrank|.*_status)$'), ' ') AS INTEGER) END AS "\1",
    CASE WHEN regexp_full_match(COLUMNS('^(bene_psnyrs.*)$'),
                                ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(trim(COLUMNS('^(bene_psnyrs.*)$'), ' ') AS DECIMAL(38, 14)) END AS "\1",
    directory_name, file_name, file_type, file_period, performance_year, iteration, alr_file_type, delivery_id
FROM raw_underserved LEFT JOIN file_names USING (file_name)
