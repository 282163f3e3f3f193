-- uses: assignment_history, settlement_population, enrollment
SELECT *, count(*) AS row_count
FROM (
    SELECT 'assignment_history' AS relation, bene_mbi_id AS key_1, enroll_month::VARCHAR AS key_2, file_name AS key_3
    FROM assignment_history
    UNION ALL SELECT 'file_parameters', performance_year::VARCHAR, file_period, file_type FROM file_parameters
    UNION ALL SELECT 'governing_file', aco_id, enroll_month::VARCHAR, NULL FROM governing_file
    UNION ALL SELECT 'settlement_population', delivery_id, bene_mbi_id, NULL FROM settlement_population
    UNION ALL SELECT 'enrollment', current_bene_mbi_id, enrollment_start_date::VARCHAR, NULL FROM enrollment)
GROUP BY ALL
HAVING row_count > 1
