-- uses: delivery_catalog
SELECT performance_year, report_year, file_period, period_start_date, period_end_date, priority, file_type,
    'seed' AS parameter_source
FROM report_calendar
UNION ALL
SELECT DISTINCT year, covered, file_period, make_date(covered, 1, 1), make_date(covered, 12, 31),
    (SELECT max(priority) FROM report_calendar WHERE file_type = 'benchmark'), 'benchmark', 'derived'
FROM (
    SELECT file_period, try_cast(regexp_extract(performance_year, '^\d{4}$') AS INTEGER) AS year,
        try_cast(regexp_extract(file_period, '[1-9]\d{3}$') AS INTEGER) AS covered
    FROM delivery_catalog WHERE alr_file_type = 'benchmark')
WHERE year IS NOT NULL AND covered IS NOT NULL
    AND (year, file_period) NOT IN (
        SELECT (performance_year, file_period) FROM report_calendar WHERE file_type = 'benchmark')
