-- uses: stage_practices
SELECT DISTINCT ON (bene_mbi_id, delivery_id)
    bene_mbi_id, delivery_id, master_id AS top_tin, b_em_line_cnt_t AS tin_em_count
FROM stage_practices
WHERE bene_mbi_id IS NOT NULL AND delivery_id IS NOT NULL
ORDER BY tin_em_count DESC, top_tin
