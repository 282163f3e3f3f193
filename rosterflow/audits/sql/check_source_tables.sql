-- uses: raw_rows
SELECT tables.table_name, required_columns, count(raw_rows.table_name) AS row_count,
    count(DISTINCT file_name) AS file_count,
    count(raw_rows.table_name) - count(file_name) AS rows_without_file,
    count(raw_rows.table_name) - count(bene_mbi_id) AS rows_without_id
FROM (
    VALUES ('raw_assigned', 177), ('raw_practices', 11), ('raw_providers', 12), ('raw_turnover', 15),
        ('raw_assignable', 10), ('raw_underserved', 8)) AS tables (table_name, required_columns)
LEFT JOIN raw_rows ON tables.table_name = raw_rows.table_name
GROUP BY ALL
