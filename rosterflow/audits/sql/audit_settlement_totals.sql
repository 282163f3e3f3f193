-- uses: settlement_population
SELECT delivery_id, performance_year, is_latest_delivery, period_start_date, period_end_date, roster_rows,
    beneficiaries, population_rows, person_years, population_rows - beneficiaries AS surplus_rows,
    coalesce(period_start_date::VARCHAR = performance_year || '-01-01'
        AND period_end_date::VARCHAR = performance_year || '-12-31', false) AS window_ok
FROM (
    SELECT delivery_id, count(*) AS roster_rows, count(DISTINCT bene_mbi_id) AS beneficiaries
    FROM stage_assigned WHERE alr_file_type = 'settlement' GROUP BY ALL)
JOIN (
    SELECT delivery_id, max(COLUMNS('^(performance_year|is_latest_delivery|period_.*_date)$')),
        count(*) AS population_rows, sum(bene_psnyrs) AS person_years
    FROM settlement_population GROUP BY delivery_id) USING (delivery_id)
