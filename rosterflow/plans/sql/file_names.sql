-- What each file name in the report tables says.
SELECT file_name, token[2] AS aco_id, token[4] AS file_type, file_period, performance_year, iteration,
    CASE WHEN token[4] = 'QALR' THEN 'quarterly'
         WHEN token[4] = 'AALR' AND short THEN 'initial'
         WHEN token[4] = 'AALR' AND file_period[1] = 'Y' THEN
             CASE WHEN file_period[2:5] = performance_year THEN 'settlement'
                  WHEN file_period[2:5] < performance_year THEN 'benchmark' END END AS alr_file_type,
    string_split(file_name, '_')[1] AS delivery_id,
    string_split(iteration, '_')[1] AS t_stamp
FROM (
    SELECT file_name,
        list_resize(string_split(file_name, '.'), 7, '') AS token,
        token[5][1] = 'D' AS short,
        '20' || token[6 - short::INTEGER][2:3] AS performance_year,
        if(short, 'Y' || performance_year, token[5]) AS file_period,
        token[7 - short::INTEGER] AS iteration
    FROM (
        SELECT file_name FROM raw_assigned UNION SELECT file_name FROM raw_practices
        UNION SELECT file_name FROM raw_providers UNION SELECT file_name FROM raw_turnover
        UNION SELECT file_name FROM raw_assignable UNION SELECT file_name FROM raw_underserved)
    WHERE file_name IS NOT NULL)
