-- uses: stage_providers, governing_file
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY performance_year, npi_used) AS patients
    FROM (
        SELECT DISTINCT performance_year, npi_used, bene_mbi_id
        FROM stage_providers SEMI JOIN governing_file USING (delivery_id)
        WHERE bene_mbi_id IS NOT NULL AND npi_used IS NOT NULL AND pcs_count > 0)
)
SELECT performance_year, a.npi_used AS npi_a, b.npi_used AS npi_b, count(*) AS shared_patients,
    a.patients AS patients_a, b.patients AS patients_b, count(*) / (a.patients + b.patients - count(*)) AS overlap
FROM visits AS a JOIN visits AS b USING (performance_year, bene_mbi_id)
WHERE a.npi_used < b.npi_used
GROUP BY performance_year, npi_a, npi_b, a.patients, b.patients
HAVING shared_patients >= 2
