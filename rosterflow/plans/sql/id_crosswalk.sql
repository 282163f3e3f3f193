-- Walks back from the ids that have no link, so it never enters a cycle.
-- uses: newest_id_changes
WITH RECURSIVE links AS (
    SELECT * FROM newest_id_changes WHERE prvs_num != crnt_num
), paths AS (
    SELECT prvs_num, crnt_num, 1 AS hops FROM links WHERE crnt_num NOT IN (SELECT prvs_num FROM links)
    UNION ALL
    SELECT links.prvs_num, paths.crnt_num, hops + 1 FROM links JOIN paths ON links.crnt_num = paths.prvs_num
)
SELECT * FROM paths
