-- uses: id_crosswalk
SELECT prvs_num, issue, targets, newest_target
FROM (
    SELECT prvs_num, targets, newest.crnt_num AS newest_target, unnest([
        if(targets > 1, 'several_targets', NULL),
        if(targets > 0 AND newest.crnt_num = prvs_num, 'withdrawn', NULL),
        if(hops > 1, 'chain', NULL),
        if(newest.crnt_num != prvs_num AND hops IS NULL, 'cycle', NULL)]) AS issue
    FROM newest_id_changes AS newest
    JOIN (
        SELECT prvs_num, count(DISTINCT nullif(crnt_num, prvs_num)) AS targets
        FROM raw_crosswalk GROUP BY prvs_num) USING (prvs_num)
    LEFT JOIN id_crosswalk USING (prvs_num))
WHERE issue IS NOT NULL
