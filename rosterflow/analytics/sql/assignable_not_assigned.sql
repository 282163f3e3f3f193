-- uses: stage_assignable, enrollment_by_aco
SELECT aco_id, bene_mbi_id, delivery_id, coalesce(bool_or(va_selection_only = '1'), false) AS voluntary,
    max(enroll_month) AS last_enrolled_month
FROM (SELECT aco_id, arg_max(delivery_id, enroll_month) AS delivery_id FROM governing_file GROUP BY aco_id)
JOIN stage_assignable USING (delivery_id)
ANTI JOIN stage_assigned USING (delivery_id, bene_mbi_id)
LEFT JOIN enrollment_by_aco USING (aco_id, bene_mbi_id)
WHERE bene_mbi_id IS NOT NULL
GROUP BY ALL
