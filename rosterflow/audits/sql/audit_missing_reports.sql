-- uses: placed_files
WITH received AS (
    SELECT aco_id, try_cast(performance_year AS INTEGER) AS performance_year, file_period, alr_file_type AS file_type,
        period_end_date
    FROM placed_files SEMI JOIN delivery_catalog USING (file_name)
    WHERE alr_file_type IN ('initial', 'quarterly')
)
SELECT aco_id, performance_year, file_period, file_type, period_end_date, latest > period_end_date AS overdue
FROM (SELECT DISTINCT aco_id, performance_year, max(period_end_date) OVER (PARTITION BY aco_id) AS latest FROM received)
JOIN report_calendar USING (performance_year)
ANTI JOIN received USING (aco_id, performance_year, file_period, file_type)
WHERE file_type IN ('initial', 'quarterly')
