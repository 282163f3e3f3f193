-- uses: successive_quarters, stage_turnover
WITH listed AS (
    SELECT DISTINCT file_name AS name, bene_mbi_id FROM raw_assigned WHERE bene_mbi_id IS NOT NULL
), flows AS (
    SELECT file_name, bene_mbi_id,
        CASE WHEN later.name IS NULL THEN 'dropped' WHEN earlier.name IS NULL THEN 'added' ELSE 'retained' END AS flow
    FROM (FROM successive_quarters JOIN listed ON name = file_name) AS later
    FULL JOIN (FROM successive_quarters JOIN listed ON name = previous_file_name) AS earlier
        USING (file_name, bene_mbi_id)
), reasons AS (
    SELECT delivery_id, bene_mbi_id, 'dropped' AS flow, max(COLUMNS('_r0\d$')) FROM stage_turnover GROUP BY 1, 2
)
SELECT aco_id, file_period, count(*) FILTER (flow = 'retained') AS retained, count(*) FILTER (flow = 'added') AS added,
    count(*) FILTER (flow = 'dropped') AS dropped,
    count(*) FILTER (plur_r05 > 0) AS plur_r05, count(*) FILTER (ab_r01 > 0) AS ab_r01,
    count(*) FILTER (hmo_r03 > 0) AS hmo_r03, count(*) FILTER (no_us_r02 > 0) AS no_us_r02,
    count(*) FILTER (mdm_r04 > 0) AS mdm_r04, count(*) FILTER (nofnd_r06 > 0) AS nofnd_r06,
    count(*) FILTER (flow = 'dropped' AND greatest(0, *COLUMNS('_r0\d$')) = 0) AS unexplained
FROM successive_quarters LEFT JOIN flows USING (file_name) LEFT JOIN reasons USING (delivery_id, bene_mbi_id, flow)
GROUP BY aco_id, file_period
