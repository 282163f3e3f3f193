-- uses: delivery_coverage
SELECT c.aco_id, enroll_month, c.performance_year, file_period, c.t_stamp, file_name, delivery_id, priority,
    c.alr_file_type
FROM delivery_coverage AS c JOIN file_names USING (file_name)
WHERE precedence = 1
