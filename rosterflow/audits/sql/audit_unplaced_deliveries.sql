-- uses: placed_files
SELECT DISTINCT delivery_id, performance_year, file_period, alr_file_type
FROM (SELECT file_name FROM raw_assigned UNION SELECT file_name FROM raw_turnover)
LEFT JOIN file_names USING (file_name)
ANTI JOIN placed_files USING (file_name)
