-- uses: raw_rows
SELECT table_name, column_name, file_name, count(*) AS filled_rows, count(*) FILTER (bad) AS bad_rows,
    min(id) FILTER (bad) AS example
FROM (
    SELECT *, NOT CASE WHEN column_name = 'bene_mbi_id' THEN regexp_full_match(id, '[0-9A-Z]{11}')
                       WHEN column_name IN ('master_id', 'va_tin') THEN regexp_full_match(id, '\d{9}')
                       ELSE regexp_full_match(id, '\d{10}') END AS bad
    FROM (UNPIVOT raw_rows ON bene_mbi_id, master_id, va_tin, npi_used, va_npi INTO NAME column_name VALUE id))
GROUP BY ALL
HAVING bad_rows > 0
