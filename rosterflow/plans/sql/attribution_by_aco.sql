-- uses: enrollment_by_aco, id_crosswalk, top_care
SELECT aco_id, person_id, person_id AS member_id, person_id AS patient_id,
    strftime(enroll_month, '%Y%m') AS year_month, 'medicare' AS payer, 'medicare' AS plan, 'medicare' AS data_source,
    top_npi AS payer_attributed_provider, top_tin AS payer_attributed_provider_practice,
    NULL::VARCHAR AS payer_attributed_provider_organization, NULL::VARCHAR AS payer_attributed_provider_lob,
    NULL::VARCHAR AS custom_attributed_provider, NULL::VARCHAR AS custom_attributed_provider_practice,
    NULL::VARCHAR AS custom_attributed_provider_organization, NULL::VARCHAR AS custom_attributed_provider_lob,
    file_name, period_end_date::TIMESTAMP AS ingest_datetime, NULL::VARCHAR AS last_run
FROM (
    SELECT *, coalesce(crnt_num, bene_mbi_id) AS person_id
    FROM enrollment_by_aco JOIN placed_files USING (aco_id, file_name)
    LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num
    QUALIFY 1 = row_number() OVER (PARTITION BY aco_id, person_id, enroll_month ORDER BY hops IS NOT NULL, bene_mbi_id))
LEFT JOIN top_care USING (bene_mbi_id, delivery_id)
