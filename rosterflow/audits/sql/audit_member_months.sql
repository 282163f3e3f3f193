-- uses: person_records
WITH feed AS (
    SELECT coalesce(crnt_num, bene_mbi_id) AS person_id, bene_member_month AS year_month
    FROM feed_member_months LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num
    WHERE bene_mbi_id IS NOT NULL AND regexp_full_match(bene_member_month, '\d{4}(0[1-9]|1[0-2])')
), enrolled AS (
    SELECT person_id, strftime(enroll_month, '%Y%m') AS year_month
    FROM person_records
    WHERE person_id IS NOT NULL
        AND year_month BETWEEN (SELECT min(year_month) FROM feed) AND (SELECT max(year_month) FROM feed)
)
SELECT *, 'missing' AS failure FROM (FROM feed EXCEPT FROM enrolled)
UNION ALL SELECT *, 'unexpected' FROM (FROM enrolled EXCEPT FROM feed)
