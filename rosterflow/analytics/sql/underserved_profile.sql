-- uses: governed_history
SELECT aco_id, year(enroll_month)::INTEGER AS calendar_year,
    if(adi_natrank BETWEEN 1 AND 100, (adi_natrank - 1) // 20 + 1, NULL) AS adi_band,
    count(*) AS member_months, count(DISTINCT bene_mbi_id) AS beneficiaries,
    count(*) FILTER (bene_lis_status = 1) AS lis_months, count(*) FILTER (bene_dual_status = 1) AS dual_months,
    count(*) FILTER (bene_lis_status = 1 OR bene_dual_status = 1) / count(*) AS underserved_share
FROM governed_history JOIN file_names USING (file_name)
WHERE enroll_flag > 0
GROUP BY ALL
