-- uses: enrolled_months
SELECT aco_id, enroll_month, file_name, coalesce(eligible, 0) AS eligible_ids, coalesce(own, 0) AS enrolled_rows,
    coalesce(total, 0) - enrolled_rows AS foreign_rows, eligible_ids - enrolled_rows AS lost_ids
FROM governing_file
LEFT JOIN (
    SELECT file_name, enroll_month, count(DISTINCT [bene_mbi_id]) AS eligible
    FROM roster_months WHERE enroll_flag > 0 GROUP BY ALL) USING (file_name, enroll_month)
LEFT JOIN (
    SELECT file_name, enroll_month, count(*) AS own FROM enrolled_months GROUP BY ALL) USING (file_name, enroll_month)
LEFT JOIN (
    SELECT aco_id, enroll_month, count(*) AS total FROM enrolled_months GROUP BY ALL) USING (aco_id, enroll_month)
