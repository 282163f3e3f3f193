-- uses: raw_rows, file_names
WITH listed AS (
    SELECT delivery_id, table_name, count(*) AS total,
        list(DISTINCT bene_mbi_id) FILTER (bene_mbi_id IS NOT NULL) AS ids
    FROM raw_rows JOIN file_names USING (file_name) GROUP BY ALL
)
SELECT delivery_id, table_name, coalesce(total, 0) AS row_count,
    len(list_intersect(coalesce(ids, []), coalesce(roster, []))) AS matched_ids,
    coalesce(len(ids), 0) - matched_ids AS extra_ids, coalesce(len(roster), 0) - matched_ids AS absent_ids
FROM (
    SELECT DISTINCT delivery_id,
        unnest(['raw_practices', 'raw_providers', 'raw_turnover', 'raw_assignable', 'raw_underserved']) AS table_name
    FROM listed)
LEFT JOIN listed USING (delivery_id, table_name)
LEFT JOIN (SELECT delivery_id, ids AS roster FROM listed WHERE table_name = 'raw_assigned') USING (delivery_id)
