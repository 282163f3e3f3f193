-- uses: assignment_history, governing_file
SELECT * EXCLUDE (delivery_id, plur_r05, ab_r01, hmo_r03, no_us_r02, mdm_r04, nofnd_r06)
FROM assignment_history SEMI JOIN governing_file USING (file_name, enroll_month)
WHERE row_number = 1
