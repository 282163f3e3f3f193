-- uses: raw_rows
SELECT table_name, column_name, raw_value, target_type, count(*) AS row_count, count(DISTINCT file_name) AS file_count
FROM (
    SELECT *, trim(raw_value, ' ') AS text,
        CASE WHEN column_name LIKE '%\_dt' ESCAPE '\' THEN 'date'
             WHEN regexp_matches(column_name, '_score$|^bene_rsk|^bene_psnyrs') THEN 'decimal'
             WHEN regexp_matches(column_name, '^enrollflag|^hcc_col|_r0\d$|^assign|^(lti|bene_lis|bene_dual)_status')
                 OR column_name IN ('in_va_max', 'cba_flag', 'partd_months', 'new_enrollee', 'bene_race_cd',
                                    'b_em_line_cnt_t', 'pcs_count', 'adi_natrank') THEN 'int' END AS target_type
    FROM (UNPIVOT raw_rows ON COLUMNS(* EXCLUDE (table_name, file_name)) INTO NAME column_name VALUE raw_value))
WHERE text != '' AND NOT CASE target_type
    WHEN 'int' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
    WHEN 'decimal' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND try_cast(text AS DECIMAL(38, 14)) IS NOT NULL
    WHEN 'date' THEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND try_strptime(text, '%m/%d/%Y') IS NOT NULL END
GROUP BY ALL
