SELECT table_name, string_split(file_name, '_')[1] AS delivery_id,
    count(DISTINCT file_name) AS files, count(*) AS row_count
FROM (
    SELECT 'raw_assigned' AS table_name, file_name FROM raw_assigned
    UNION ALL SELECT 'raw_practices', file_name FROM raw_practices
    UNION ALL SELECT 'raw_providers', file_name FROM raw_providers
    UNION ALL SELECT 'raw_turnover', file_name FROM raw_turnover
    UNION ALL SELECT 'raw_assignable', file_name FROM raw_assignable
    UNION ALL SELECT 'raw_underserved', file_name FROM raw_underserved)
GROUP BY ALL
