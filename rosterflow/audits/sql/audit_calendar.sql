SELECT performance_year, file_period, file_type, failure, period_start_date, period_end_date
FROM (
    SELECT *, unnest([
        if(day(period_start_date) != 1 OR period_end_date != period_start_date + INTERVAL 12 MONTH - INTERVAL 1 DAY,
           'not_twelve_months', NULL),
        if(file_type = 'benchmark' AND strftime(period_start_date, '%Y%m') != report_year || '01',
           'benchmark_off_year', NULL),
        if(file_type = 'settlement' AND (strftime(period_start_date, '%Y%m') != performance_year || '01'
           OR report_year != performance_year OR priority IS NOT NULL), 'bad_settlement', NULL),
        if(file_type != 'settlement' AND priority IS NULL, 'missing_priority', NULL)]) AS failure
    FROM report_calendar)
WHERE failure IS NOT NULL
