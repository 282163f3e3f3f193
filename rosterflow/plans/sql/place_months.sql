-- uses: roster_months
SELECT bene_mbi_id, file_name, month_number, enroll_month, enroll_flag, priority FROM roster_months
