-- uses: person_months
WITH followed AS (
    SELECT *, min(enroll_month) OVER along AS cohort_month, row_number() OVER along AS months_held,
        date_diff('month', cohort_month, enroll_month)::INTEGER AS months_since
    FROM person_months WINDOW along AS (PARTITION BY aco_id, person_id ORDER BY enroll_month)
)
SELECT aco_id, cohort_month, months_since, cohort_size, count(*) AS enrolled,
    count(*) FILTER (months_held > months_since) AS continuous, count(*) / cohort_size AS retention
FROM followed
JOIN (
    SELECT aco_id, cohort_month, count(DISTINCT person_id) AS cohort_size
    FROM followed GROUP BY ALL) USING (aco_id, cohort_month)
GROUP BY aco_id, cohort_month, months_since, cohort_size
