-- uses: person_months, provider_attribution, member_month_risk, governing_file
WITH months AS (
    SELECT m.person_id, m.enroll_month, m.aco_id, year(m.enroll_month)::INTEGER AS calendar_year,
        payer_attributed_provider_practice AS practice, risk_score
    FROM person_months AS m
    JOIN provider_attribution AS a ON a.person_id = m.person_id AND year_month = strftime(m.enroll_month, '%Y%m')
    JOIN member_month_risk AS r ON r.bene_mbi_id = m.bene_mbi_id AND r.enroll_month = m.enroll_month),
years AS (
    SELECT aco_id, calendar_year, sum(risk_score)::VARCHAR::DOUBLE / count(risk_score) AS overall_mean,
        (aco_id, make_date(calendar_year + 1, 1, 1)) IN (SELECT (aco_id, enroll_month) FROM governing_file) AS followed
    FROM months GROUP BY aco_id, calendar_year),
practices AS (
    SELECT m.aco_id, m.calendar_year, m.practice, count(DISTINCT m.person_id) AS persons, count(*) AS member_months,
        count(m.risk_score) AS scored_months, sum(m.risk_score)::VARCHAR::DOUBLE / count(m.risk_score) AS mean_score,
        count(*) FILTER (month(m.enroll_month) = 12) AS in_december,
        count(january.person_id) AS remained,
        count(january.person_id) FILTER (january.practice IS NOT DISTINCT FROM m.practice) AS loyal
    FROM months AS m
    LEFT JOIN months AS january
        ON january.person_id = m.person_id AND january.aco_id = m.aco_id
        AND january.enroll_month = if(month(m.enroll_month) = 12, make_date(m.calendar_year + 1, 1, 1), NULL)
    GROUP BY m.aco_id, m.calendar_year, m.practice)
SELECT aco_id, calendar_year, practice, persons, member_months, scored_months, mean_score,
    mean_score / nullif(overall_mean, 0) AS relative_risk,
    if(followed, loyal, NULL) AS stayed,
    if(followed, remained - loyal, NULL) AS moved,
    if(followed, in_december - remained, NULL) AS departed
FROM practices JOIN years USING (aco_id, calendar_year)
