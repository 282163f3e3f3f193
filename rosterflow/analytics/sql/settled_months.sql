-- The eligible months of identified rows in the latest settlement of each organisation and year.
-- uses: settlement_population
SELECT * FROM (
    SELECT aco_id, performance_year, bene_mbi_id, unnest(range(1, 13)) AS month,
        unnest([*COLUMNS('^enrollflag')]) AS enroll_flag, unnest([*COLUMNS('^bene_rsk')]) AS score
    FROM settlement_population WHERE is_latest_delivery AND bene_mbi_id IS NOT NULL)
WHERE enroll_flag > 0
