-- uses: roster_months, governing_file
SELECT aco_id, bene_mbi_id, enroll_month, enroll_flag, file_name, period_end_date AS file_date
FROM roster_months JOIN governing_file USING (file_name, enroll_month)
QUALIFY row_number() OVER (PARTITION BY aco_id, bene_mbi_id, enroll_month ORDER BY tie_break) = 1 AND enroll_flag > 0
