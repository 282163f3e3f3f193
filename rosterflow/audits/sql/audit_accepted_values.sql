-- uses: enrollment
SELECT 'enrollment' AS relation, 'enroll_flag' AS column_name, enroll_flag::VARCHAR AS bad_value, count(*) AS row_count
FROM enrollment WHERE enroll_flag NOT BETWEEN 1 AND 4 GROUP BY ALL
UNION ALL
SELECT 'file_parameters', 'parameter_source', parameter_source, count(*)
FROM file_parameters WHERE parameter_source NOT IN ('seed', 'derived') GROUP BY ALL
