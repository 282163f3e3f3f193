-- uses: stage_assigned, delivery_catalog
WITH copies AS (
    SELECT file_name, lag(file_name) OVER (
        PARTITION BY aco_id, performance_year, file_period, alr_file_type
        ORDER BY t_stamp, file_name) AS previous_file_name
    FROM delivery_catalog WHERE alr_file_type IS NOT NULL
    QUALIFY previous_file_name IS NOT NULL
), contents AS (
    SELECT file_name AS name, bene_mbi_id, list(DISTINCT content ORDER BY content) AS content
    FROM (
        SELECT file_name, bene_mbi_id,
            row(*COLUMNS(* EXCLUDE (directory_name, file_name, iteration, delivery_id)))::VARCHAR AS content
        FROM stage_assigned WHERE bene_mbi_id IS NOT NULL)
    GROUP BY ALL
)
SELECT file_name, bene_mbi_id, previous_file_name,
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed'
         ELSE 'changed' END AS change
FROM (FROM copies JOIN contents ON name = file_name) AS later
FULL JOIN (FROM copies JOIN contents ON name = previous_file_name) AS earlier
    USING (file_name, previous_file_name, bene_mbi_id)
WHERE earlier.content IS DISTINCT FROM later.content
