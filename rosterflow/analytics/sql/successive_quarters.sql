-- Each quarter's latest roster, beside that of the quarter before in the same year.
-- uses: delivery_catalog
WITH rosters AS (
    SELECT DISTINCT ON (aco_id, file_period) *, try_cast(file_period[-1] AS INTEGER) AS quarter
    FROM delivery_catalog
    WHERE alr_file_type = 'quarterly' AND file_period IN [performance_year || 'Q' || n FOR n IN [1, 2, 3, 4]]
    ORDER BY t_stamp DESC, file_name DESC
)
SELECT later.*, earlier.file_name AS previous_file_name, earlier.file_period AS previous_period
FROM rosters AS later JOIN rosters AS earlier USING (aco_id, performance_year)
WHERE later.quarter = earlier.quarter + 1
