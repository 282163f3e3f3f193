-- uses: assignment_history
SELECT file_name, bene_mbi_id,
    CASE WHEN file_name NOT IN (SELECT file_name FROM placed_files WHERE alr_file_type != 'settlement')
             THEN 'wrong_file'
         WHEN outside_rows > 0 THEN 'outside_window'
         WHEN distinct_months != 12 THEN 'missing_months'
         WHEN row_count != 12 THEN 'repeated_months' END AS failure,
    row_count, distinct_months, outside_rows
FROM (
    SELECT file_name, bene_mbi_id, count(*) AS row_count, count(DISTINCT enroll_month) AS distinct_months,
        count(*) FILTER (enroll_month NOT BETWEEN period_start_date AND period_end_date) AS outside_rows
    FROM assignment_history GROUP BY ALL)
WHERE failure IS NOT NULL
