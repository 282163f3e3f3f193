-- uses: member_month_risk
WITH yearly AS (
    SELECT aco_id, year(enroll_month)::INTEGER AS calendar_year, enroll_flag, count(*) AS member_months,
        count(risk_score) AS scored_months, sum(risk_score) AS score_sum,
        score_sum::VARCHAR::DOUBLE / scored_months AS mean_score
    FROM member_month_risk GROUP BY ALL
)
SELECT yearly.*, mean_score / nullif(mean_before, 0) AS risk_ratio
FROM yearly
LEFT JOIN (SELECT aco_id, calendar_year + 1 AS calendar_year, enroll_flag, mean_score AS mean_before FROM yearly)
    USING (aco_id, calendar_year, enroll_flag)
