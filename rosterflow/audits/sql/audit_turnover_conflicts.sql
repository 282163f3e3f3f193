-- uses: enrolled_months, stage_turnover
SELECT bene_mbi_id, enroll_month, delivery_id,
    max(list_sum([plur_r05, ab_r01, hmo_r03, no_us_r02, mdm_r04, nofnd_r06]))::BIGINT AS reason_total
FROM enrolled_months JOIN stage_turnover USING (bene_mbi_id, delivery_id)
GROUP BY ALL
HAVING reason_total > 0
