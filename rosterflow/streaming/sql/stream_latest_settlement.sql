-- uses: stage_assigned
SELECT aco_id, performance_year, bene_mbi_id, t_stamp, count(*) AS row_count,
    max(len([flag FOR flag IN flags IF flag > 0]))::INTEGER AS eligible_months
FROM (
    SELECT *, [*COLUMNS('^enrollflag')] AS flags
    FROM stage_assigned JOIN (SELECT file_name, aco_id, t_stamp FROM file_names) USING (file_name)
    WHERE alr_file_type = 'settlement'
    QUALIFY t_stamp = max(t_stamp) OVER (PARTITION BY aco_id, performance_year))
WHERE bene_mbi_id IS NOT NULL
GROUP BY ALL
