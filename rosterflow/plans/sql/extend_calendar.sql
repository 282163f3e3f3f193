-- uses: delivery_catalog
WITH years AS (
    SELECT year FROM (
        SELECT performance_year AS year FROM report_calendar
        UNION SELECT try_cast(regexp_extract(performance_year, '^\d{4}$') AS INTEGER) FROM delivery_catalog)
    WHERE year BETWEEN 2000 AND 2099
), reports AS (
    SELECT year AS performance_year, (year - back)::INTEGER AS report_year, 'Y' || (year - back) AS file_period,
        make_date(year - back, 1, 1) AS period_start_date, 1 AS priority, 'benchmark' AS file_type
    FROM (SELECT year, unnest([1, 2, 3]) AS back FROM years)
    UNION ALL
    SELECT year, year, year || 'Q' || quarter, (make_date(year - 1, 1, 1) + to_months(3 * quarter))::DATE,
        6 - quarter, 'quarterly'
    FROM (SELECT year, unnest([1, 2, 3, 4]) AS quarter FROM years)
    UNION ALL SELECT year, year, 'Y' || year, make_date(year - 2, 10, 1), 6, 'initial' FROM years
    UNION ALL SELECT year, year, 'Y' || year, make_date(year, 1, 1), NULL, 'settlement' FROM years
), standard AS (
    SELECT performance_year, report_year, file_period, period_start_date,
        last_day(period_start_date + INTERVAL 11 MONTH) AS period_end_date, priority, file_type
    FROM reports
)
SELECT s.*,
    CASE WHEN c.report_year IS NULL THEN 'missing'
         WHEN (s.report_year, s.period_start_date, s.period_end_date, s.priority)
             IS NOT DISTINCT FROM (c.report_year, c.period_start_date, c.period_end_date, c.priority) THEN 'same'
         ELSE 'differs' END AS status
FROM standard AS s LEFT JOIN report_calendar AS c USING (performance_year, file_period, file_type)
