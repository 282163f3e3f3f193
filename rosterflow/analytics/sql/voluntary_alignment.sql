-- uses: person_months, governed_history
SELECT person_id, enroll_month, aco_id, va_selection_only IS NOT DISTINCT FROM '1' AS selection_only,
    va_tin AS chosen_practice, va_npi AS chosen_provider,
    top_tin AS attributed_practice, top_npi AS attributed_provider,
    CASE WHEN top_tin IS NULL THEN 'unattributed'
         WHEN va_tin IS NULL THEN 'choice_missing'
         WHEN va_tin != top_tin THEN 'other_practice'
         WHEN va_npi = top_npi THEN 'same_provider'
         ELSE 'same_practice' END AS status
FROM person_months JOIN governed_history USING (bene_mbi_id, enroll_month)
WHERE in_va_max = 1 OR va_selection_only = '1'
