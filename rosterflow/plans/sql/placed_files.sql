-- The files that have a parameters row.
-- uses: file_parameters
SELECT names.*, report_year, period_start_date, period_end_date, priority
FROM file_names AS names
JOIN file_parameters AS parameters
    ON names.performance_year = parameters.performance_year::VARCHAR
    AND names.file_period = parameters.file_period AND names.alr_file_type = parameters.file_type
