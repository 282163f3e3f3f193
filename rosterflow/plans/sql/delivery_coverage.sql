-- uses: placed_files
SELECT file_name, enroll_month, month_number, aco_id, performance_year, t_stamp, alr_file_type, priority,
    row_number() OVER (
        PARTITION BY aco_id, enroll_month
        ORDER BY performance_year, priority NULLS LAST, t_stamp DESC, file_name DESC)::INTEGER AS precedence
FROM (
    SELECT *, (date_trunc('month', period_start_date) + to_months(month_number - 1))::DATE AS enroll_month
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS month_number FROM placed_files))
SEMI JOIN delivery_catalog USING (file_name)
WHERE alr_file_type != 'settlement' AND enroll_month <= period_end_date
