-- uses: stage_turnover, placed_files
SELECT DISTINCT ON (bene_mbi_id, t.performance_year)
    bene_mbi_id, t.performance_year, file_name, t.file_period, plur_r05, ab_r01, hmo_r03, no_us_r02, mdm_r04, nofnd_r06
FROM stage_turnover AS t JOIN placed_files USING (file_name)
WHERE bene_mbi_id IS NOT NULL AND t.alr_file_type != 'settlement'
ORDER BY priority, t.iteration DESC, file_name DESC,
    plur_r05 DESC, ab_r01 DESC, hmo_r03 DESC, no_us_r02 DESC, mdm_r04 DESC, nofnd_r06 DESC
