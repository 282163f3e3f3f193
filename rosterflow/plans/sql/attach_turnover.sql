-- uses: roster_months, latest_turnover
SELECT * EXCLUDE (file_name, file_period)
FROM (SELECT bene_mbi_id, performance_year, count(*) // 12 AS roster_rows FROM roster_months GROUP BY ALL)
LEFT JOIN latest_turnover USING (bene_mbi_id, performance_year)
