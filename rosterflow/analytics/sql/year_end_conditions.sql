-- The 120 condition flags of each person's last enrolled month of each calendar year.
-- uses: person_records
SELECT * EXCLUDE (flags), unnest(range(1, 121))::INTEGER AS condition_number, unnest(flags) AS flag
FROM (
    SELECT person_id, year(enroll_month)::INTEGER AS calendar_year, aco_id, hcc_version, bene_mbi_id, delivery_id,
        [*COLUMNS('^hcc_col_')] AS flags
    FROM person_records WHERE person_id IS NOT NULL
    QUALIFY enroll_month = max(enroll_month) OVER (PARTITION BY person_id, calendar_year))
