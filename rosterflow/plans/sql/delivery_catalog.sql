-- uses: file_names
SELECT file_name, aco_id, file_type, file_period, performance_year, iteration, alr_file_type, delivery_id, t_stamp,
    count(*) AS row_count
FROM raw_assigned LEFT JOIN file_names USING (file_name)
GROUP BY ALL
