WITH RECURSIVE posts AS (
    SELECT DISTINCT master_id, npi_used FROM raw_providers WHERE master_id IS NOT NULL
), reached AS (
    SELECT master_id, master_id AS origin FROM posts
    UNION
    SELECT there.master_id, origin
    FROM reached JOIN posts AS here USING (master_id) JOIN posts AS there ON here.npi_used = there.npi_used
    WHERE origin < there.master_id
), members AS (
    SELECT master_id, min(origin) AS network_id FROM reached GROUP BY master_id
)
SELECT * FROM members
JOIN (
    SELECT network_id, count(DISTINCT master_id) AS practices, count(DISTINCT npi_used) AS providers
    FROM members JOIN posts USING (master_id) GROUP BY network_id) USING (network_id)
