-- uses: stage_assigned, top_care
SELECT * FROM (SELECT bene_mbi_id, file_name, delivery_id FROM stage_assigned)
LEFT JOIN top_care USING (bene_mbi_id, delivery_id)
