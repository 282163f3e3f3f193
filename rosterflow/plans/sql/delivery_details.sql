-- What the other tables say about each beneficiary and delivery on a roster, once per combination of matches.
-- uses: stage_assigned, top_care, stage_assignable, stage_underserved
SELECT bene_mbi_id, delivery_id, top_tin, tin_em_count, top_npi, npi_em_count, va_selection_only, adi_natrank,
    bene_lis_status, bene_dual_status, bene_psnyrs_lis_dual, bene_psnyrs
FROM (SELECT DISTINCT bene_mbi_id, delivery_id FROM stage_assigned)
LEFT JOIN top_care USING (bene_mbi_id, delivery_id)
LEFT JOIN stage_assignable USING (bene_mbi_id, delivery_id)
LEFT JOIN stage_underserved USING (bene_mbi_id, delivery_id)
