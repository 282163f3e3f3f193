-- uses: enrolled_months
SELECT bene_mbi_id, enroll_month, failure, enroll_flag, file_name
FROM (
    SELECT *, unnest(CASE
        WHEN alr_file_type = 'quarterly' AND enroll_flag <= 4 THEN [
            if(by_type[enroll_flag] IS NULL, 'type_score_missing', NULL),
            if(list_count(list_filter(by_type, lambda score, n: n != enroll_flag)) > 0, 'other_type_filled', NULL)]
        WHEN alr_file_type = 'benchmark' THEN [
            if(by_month[month_number] IS NULL, 'monthly_score_missing', NULL),
            if(list_count(by_type) > 0, 'type_score_in_benchmark', NULL)] END) AS failure
    FROM (
        SELECT *, [esrd_score, dis_score, agdu_score, agnd_score] AS by_type, [*COLUMNS('^bene_rsk')] AS by_month
        FROM enrolled_months))
WHERE failure IS NOT NULL
