-- uses: person_months, enrollment, member_month_risk
WITH months AS (
    SELECT m.person_id, m.aco_id, year(m.enroll_month)::INTEGER AS calendar_year, state_county_cd, risk_score
    FROM person_months AS m
    JOIN enrollment ON current_bene_mbi_id = m.bene_mbi_id AND enrollment_start_date = m.enroll_month
    JOIN member_month_risk AS r ON r.bene_mbi_id = m.bene_mbi_id AND r.enroll_month = m.enroll_month),
compared AS (
    SELECT *, count(*) OVER (PARTITION BY aco_id, calendar_year) AS own_months, count(*) OVER county AS county_months,
        (sum(risk_score) OVER county)::VARCHAR::DOUBLE / count(risk_score) OVER county AS county_mean
    FROM months
    WINDOW county AS (PARTITION BY state_county_cd, calendar_year))
SELECT aco_id, calendar_year, state_county_cd, count(DISTINCT person_id) AS persons, count(*) AS member_months,
    count(*) / 12 AS person_years,
    count(*) / max(own_months) AS county_weight,
    count(*) / max(county_months) AS market_share,
    sum(risk_score)::VARCHAR::DOUBLE / count(risk_score) AS mean_score,
    mean_score / nullif(max(county_mean), 0) AS relative_risk
FROM compared
GROUP BY aco_id, calendar_year, state_county_cd
