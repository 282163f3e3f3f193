-- uses: year_end_conditions
WITH present AS (
    SELECT person_id, calendar_year, hcc_version, condition_number,
        count(*) FILTER (flag = 1) OVER (PARTITION BY calendar_year, hcc_version, condition_number) AS holders,
        count(DISTINCT person_id) OVER (PARTITION BY calendar_year, hcc_version) AS persons
    FROM year_end_conditions WHERE flag IS NOT NULL
    QUALIFY flag = 1
)
SELECT *, persons_both * persons / (persons_a * persons_b) AS lift
FROM (
    SELECT calendar_year, a.hcc_version, a.condition_number AS condition_a, b.condition_number AS condition_b,
        count(*) AS persons_both, a.holders AS persons_a, b.holders AS persons_b, a.persons
    FROM present AS a JOIN present AS b USING (person_id, calendar_year)
    WHERE condition_a < condition_b
    GROUP BY ALL)
