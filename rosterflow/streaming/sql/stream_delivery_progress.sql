-- uses: raw_rows, file_names
SELECT delivery_id,
    count(*) FILTER (table_name = 'raw_assigned') AS assigned_rows,
    count(*) FILTER (table_name = 'raw_practices') AS practice_rows,
    count(*) FILTER (table_name = 'raw_providers') AS provider_rows,
    count(*) FILTER (table_name = 'raw_turnover') AS turnover_rows,
    count(*) FILTER (table_name = 'raw_assignable') AS assignable_rows,
    count(*) FILTER (table_name = 'raw_underserved') AS underserved_rows,
    count(DISTINCT nullif(table_name, 'raw_turnover')) = 5 AS complete
FROM raw_rows JOIN file_names USING (file_name)
GROUP BY ALL
