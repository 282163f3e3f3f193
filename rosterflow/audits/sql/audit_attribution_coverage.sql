-- uses: provider_attribution
WITH pairs AS (
    SELECT DISTINCT prvs_num, crnt_num FROM raw_crosswalk WHERE prvs_num != crnt_num
), eligible AS (
    SELECT coalesce(crnt_num, bene_mbi_id) AS person_id, strftime(enroll_month, '%Y%m') AS year_month
    FROM enrolled_months LEFT JOIN pairs ON bene_mbi_id = prvs_num WHERE bene_mbi_id IS NOT NULL
), attributed AS (
    SELECT person_id, year_month FROM provider_attribution WHERE person_id IS NOT NULL
)
SELECT *, 'no_attribution' AS failure FROM (FROM eligible EXCEPT FROM attributed)
UNION SELECT *, 'no_eligibility' FROM (FROM attributed EXCEPT FROM eligible)
UNION SELECT *, 'retired_id' FROM attributed WHERE person_id IN (SELECT prvs_num FROM pairs)
UNION SELECT *, 'repeated' FROM attributed GROUP BY person_id, year_month HAVING count(*) > 1
