-- uses: person_months
WITH steps AS (
    SELECT * FROM (
        SELECT aco_id, person_id, enroll_month, enroll_flag AS flag_now,
            min(enroll_month) OVER (PARTITION BY aco_id, person_id) AS first_month
        FROM person_months)
    FULL JOIN (
        SELECT aco_id, person_id, (enroll_month + INTERVAL 1 MONTH)::DATE AS enroll_month, enroll_flag AS flag_before
        FROM person_months) USING (aco_id, person_id, enroll_month)
)
SELECT aco_id, enroll_month, count(flag_now) AS members,
    count(flag_now) FILTER (flag_before IS NULL) AS joined,
    count(flag_now) FILTER (flag_before IS NULL AND first_month < enroll_month) AS rejoined,
    count(flag_before) FILTER (flag_now IS NULL) AS departed,
    count(*) FILTER (flag_now != flag_before) AS type_changed
FROM governing_file LEFT JOIN steps USING (aco_id, enroll_month)
GROUP BY ALL
