-- uses: provider_attribution
WITH marked AS (
    SELECT *, lag(practice) OVER along AS previous_practice,
        CASE WHEN lag(month) OVER along IS NULL THEN 'first'
             WHEN lag(month) OVER along + INTERVAL 1 MONTH < month THEN 'return'
             WHEN lag(practice) OVER along IS DISTINCT FROM practice THEN 'practice_change'
             WHEN lag(provider) OVER along IS DISTINCT FROM provider THEN 'provider_change' END AS reason
    FROM (
        SELECT person_id, strptime(year_month, '%Y%m')::DATE AS month, payer_attributed_provider_practice AS practice,
            payer_attributed_provider AS provider
        FROM provider_attribution WHERE person_id IS NOT NULL)
    WINDOW along AS (PARTITION BY person_id ORDER BY month)
)
SELECT person_id, min(month) AS valid_from, last_day(max(month)) AS valid_to, practice, provider,
    max(reason) AS start_reason, first(previous_practice ORDER BY month) AS previous_practice,
    spell = max(spell) OVER (PARTITION BY person_id) AS is_last
FROM (SELECT *, count(reason) OVER (PARTITION BY person_id ORDER BY month) AS spell FROM marked)
GROUP BY person_id, spell, practice, provider
