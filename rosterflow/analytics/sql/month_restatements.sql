-- uses: enrolled_months
SELECT disputed.*, enroll_flag AS published_flag
FROM (
    SELECT bene_mbi_id, enroll_month,
        count(DISTINCT file_name) AS file_count, count(DISTINCT enroll_flag) AS flag_count,
        min(enroll_flag) AS lowest_flag, max(enroll_flag) AS highest_flag
    FROM roster_months WHERE bene_mbi_id IS NOT NULL GROUP BY ALL HAVING flag_count > 1) AS disputed
LEFT JOIN enrolled_months USING (bene_mbi_id, enroll_month)
