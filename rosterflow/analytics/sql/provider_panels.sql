-- uses: provider_attribution
SELECT *, (sum(panel_size) OVER practice_month)::BIGINT AS practice_size,
    panel_size / sum(panel_size) OVER practice_month AS share,
    rank() OVER (practice_month ORDER BY panel_size DESC)::INTEGER AS panel_rank
FROM (
    SELECT year_month, payer_attributed_provider_practice AS practice, payer_attributed_provider AS provider,
        count(*) AS panel_size
    FROM provider_attribution WHERE person_id IS NOT NULL GROUP BY ALL)
WINDOW practice_month AS (PARTITION BY year_month, practice)
