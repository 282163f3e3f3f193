-- uses: stage_providers
SELECT DISTINCT ON (bene_mbi_id, delivery_id, master_id)
    bene_mbi_id, delivery_id, master_id, npi_used AS top_npi, pcs_count AS npi_em_count
FROM stage_providers
WHERE bene_mbi_id IS NOT NULL AND delivery_id IS NOT NULL AND master_id IS NOT NULL
ORDER BY npi_em_count DESC, top_npi
