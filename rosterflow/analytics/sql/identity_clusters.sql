-- uses: id_crosswalk
WITH RECURSIVE ties AS (
    SELECT DISTINCT unnest([prvs_num, crnt_num]) AS id, unnest([crnt_num, prvs_num]) AS other
    FROM raw_crosswalk WHERE prvs_num IS NOT NULL AND crnt_num IS NOT NULL
), reached AS (
    SELECT id, id AS origin FROM ties
    UNION SELECT other, origin FROM reached JOIN ties USING (id) WHERE origin < other
)
SELECT bene_mbi_id, cluster_id, count(*) OVER cluster AS cluster_size, coalesce(crnt_num, bene_mbi_id) AS person_id,
    count(DISTINCT coalesce(crnt_num, bene_mbi_id)) OVER cluster AS persons
FROM (SELECT id AS bene_mbi_id, min(origin) AS cluster_id FROM reached GROUP BY id)
LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num
WINDOW cluster AS (PARTITION BY cluster_id)
