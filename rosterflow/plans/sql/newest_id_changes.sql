-- The last word on each old id.
SELECT DISTINCT ON (prvs_num) prvs_num, crnt_num
FROM raw_crosswalk
WHERE prvs_num IS NOT NULL AND crnt_num IS NOT NULL
ORDER BY file_date DESC, file_name DESC, crnt_num DESC
