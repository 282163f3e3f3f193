-- uses: delivery_catalog
SELECT file_name, aco_id, performance_year, t_stamp, row_count,
    rank() OVER (PARTITION BY aco_id, performance_year ORDER BY t_stamp DESC) = 1 AS is_latest_delivery
FROM delivery_catalog
WHERE alr_file_type = 'settlement'
