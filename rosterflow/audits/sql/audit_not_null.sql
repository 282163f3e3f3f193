-- uses: settlement_population, enrollment
SELECT relation, column_name, row_count, row_count - filled AS null_rows, row_count = filled AS passed
FROM (
    SELECT 'enrollment' AS relation, count(*) AS row_count,
        unnest(['enroll_flag', 'current_bene_mbi_id']) AS column_name,
        unnest([count(enroll_flag), count(current_bene_mbi_id)]) AS filled
    FROM enrollment
    UNION ALL
    SELECT 'settlement_population', count(*),
        unnest(['delivery_id', 'is_latest_delivery', 'bene_mbi_id', 'period_start_date']),
        unnest([count(delivery_id), count(is_latest_delivery), count(bene_mbi_id), count(period_start_date)])
    FROM settlement_population)
