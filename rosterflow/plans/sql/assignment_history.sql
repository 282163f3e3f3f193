-- uses: roster_months, delivery_details, latest_turnover
SELECT * EXCLUDE (tie_break),
    row_number() OVER (
        PARTITION BY bene_mbi_id, enroll_month
        ORDER BY performance_year, priority NULLS LAST, iteration DESC, file_name DESC, tie_break,
            va_selection_only DESC, adi_natrank DESC, bene_lis_status DESC, bene_dual_status DESC,
            bene_psnyrs_lis_dual DESC, bene_psnyrs DESC)::INTEGER AS row_number
FROM roster_months
LEFT JOIN delivery_details USING (bene_mbi_id, delivery_id)
LEFT JOIN (SELECT * EXCLUDE (file_name, file_period) FROM latest_turnover) USING (bene_mbi_id, performance_year)
