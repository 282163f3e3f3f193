-- uses: tag_deliveries
SELECT delivery_id, alr_file_type, count(file_name) AS file_count FROM tag_deliveries GROUP BY ALL
