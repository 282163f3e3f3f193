-- The one roster row behind each enrolled month of a listed id.
-- uses: roster_months, governing_file
SELECT best.*, aco_id
FROM (
    SELECT * FROM roster_months
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bene_mbi_id, enroll_month
        ORDER BY performance_year, priority NULLS LAST, iteration DESC, file_name DESC, tie_break)) AS best
JOIN governing_file USING (file_name, enroll_month)
WHERE enroll_flag > 0
