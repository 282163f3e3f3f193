-- The one enrolled row behind each month of a person.
-- uses: enrolled_months, id_crosswalk
SELECT coalesce(crnt_num, bene_mbi_id) AS person_id, enrolled_months.*
FROM enrolled_months LEFT JOIN id_crosswalk ON bene_mbi_id = prvs_num
QUALIFY 1 = row_number() OVER (
    PARTITION BY person_id, enroll_month
    ORDER BY performance_year, priority NULLS LAST, iteration DESC, hops IS NOT NULL, bene_mbi_id)
