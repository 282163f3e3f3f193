-- uses: delivery_details
SELECT * FROM (SELECT bene_mbi_id, file_name, delivery_id FROM stage_assigned)
LEFT JOIN delivery_details USING (bene_mbi_id, delivery_id)
