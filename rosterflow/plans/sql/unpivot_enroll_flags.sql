-- uses: stage_assigned
SELECT bene_mbi_id, file_name, unnest(range(1, 13))::INTEGER AS month_number,
    unnest([*COLUMNS('^enrollflag')]) AS enroll_flag
FROM stage_assigned
