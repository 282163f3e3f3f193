-- Each beneficiary's top practice in each delivery, with its top provider.
-- uses: top_practice, top_provider
SELECT * FROM top_practice
LEFT JOIN (SELECT * RENAME (master_id AS top_tin) FROM top_provider) USING (bene_mbi_id, delivery_id, top_tin)
