-- uses: settled_months
SELECT aco_id, performance_year, enroll_flag, count(DISTINCT bene_mbi_id) AS beneficiaries, count(*) AS member_months,
    count(score) AS scored_months, count(*) / 12 AS person_years,
    sum(score)::VARCHAR::DOUBLE / count(score) AS mean_score
FROM (SELECT * EXCLUDE (score), max(score) AS score FROM settled_months GROUP BY ALL)
GROUP BY ALL
