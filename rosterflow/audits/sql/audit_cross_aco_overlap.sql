-- uses: enrollment_by_aco, enrolled_months
SELECT claims.*, aco_id AS kept_aco_id
FROM (
    SELECT bene_mbi_id, enroll_month, count(*) AS aco_count, min(aco_id) AS first_aco_id, max(aco_id) AS last_aco_id
    FROM enrollment_by_aco WHERE bene_mbi_id IS NOT NULL GROUP BY ALL) AS claims
LEFT JOIN enrolled_months USING (bene_mbi_id, enroll_month)
WHERE aco_count > 1 OR aco_id IS NULL
