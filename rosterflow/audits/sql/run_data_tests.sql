-- uses: audit_unique_keys, audit_not_null, audit_accepted_values, audit_unplaced_deliveries
SELECT test_name, if(test_name = 'unplaced_deliveries', 'warn', 'error') AS severity, failures,
    if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'history_unique' AS test_name, count(*) AS failures
    FROM audit_unique_keys WHERE relation = 'assignment_history'
    UNION ALL SELECT 'parameters_unique', count(*) FROM audit_unique_keys WHERE relation = 'file_parameters'
    UNION ALL SELECT 'governing_unique', count(*) FROM audit_unique_keys WHERE relation = 'governing_file'
    UNION ALL SELECT 'settlement_unique', count(*) FROM audit_unique_keys WHERE relation = 'settlement_population'
    UNION ALL SELECT column_name || '_not_null', null_rows FROM audit_not_null
        WHERE column_name IN ('enroll_flag', 'delivery_id', 'is_latest_delivery')
    UNION ALL SELECT 'enroll_flag_accepted', count(*) FROM audit_accepted_values WHERE relation = 'enrollment'
    UNION ALL SELECT 'parameter_source_accepted', count(*) FROM audit_accepted_values WHERE relation = 'file_parameters'
    UNION ALL SELECT 'unplaced_deliveries', count(*) FROM audit_unplaced_deliveries)
