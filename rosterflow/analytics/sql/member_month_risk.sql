-- uses: enrolled_months
SELECT bene_mbi_id, enroll_month, aco_id, enroll_flag, coalesce(by_month, by_type) AS risk_score,
    CASE WHEN by_month IS NOT NULL THEN 'monthly' WHEN by_type IS NOT NULL THEN 'type' ELSE 'none' END AS score_source,
    [dem_esrd_score, dem_dis_score, dem_agdu_score, dem_agnd_score][enroll_flag] AS demographic_score
FROM (
    SELECT *, list_extract([*COLUMNS('^bene_rsk')], month_number) AS by_month,
        [esrd_score, dis_score, agdu_score, agnd_score][enroll_flag] AS by_type
    FROM enrolled_months)
