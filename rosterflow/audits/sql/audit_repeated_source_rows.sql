-- uses: raw_rows
SELECT table_name, file_name, sum(total)::BIGINT AS row_count, sum(contents)::BIGINT AS distinct_rows,
    count(*) AS distinct_keys, count(*) FILTER (contents > 1) AS conflicting_keys, min(fewest) > 1 AS loaded_twice
FROM (
    SELECT table_name, file_name, sum(copies) AS total, count(*) AS contents, min(copies) AS fewest
    FROM (SELECT * EXCLUDE (directory_name), count(*) AS copies FROM raw_rows GROUP BY ALL)
    GROUP BY table_name, file_name, bene_mbi_id, master_id, npi_used)
GROUP BY ALL
HAVING row_count > distinct_keys
