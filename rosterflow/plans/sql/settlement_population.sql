-- uses: stage_assigned, placed_files, delivery_details
SELECT *, t_stamp = max(t_stamp) OVER (PARTITION BY aco_id, performance_year) AS is_latest_delivery
FROM stage_assigned
JOIN (SELECT file_name, aco_id, t_stamp FROM file_names) USING (file_name)
LEFT JOIN (SELECT file_name, report_year, period_start_date, period_end_date FROM placed_files) USING (file_name)
LEFT JOIN delivery_details USING (bene_mbi_id, delivery_id)
WHERE alr_file_type = 'settlement'
