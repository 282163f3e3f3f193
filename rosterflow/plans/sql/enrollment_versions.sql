-- Enrollment is worked out for every day on which a row landed, and equal states of successive days are joined.
-- uses: roster_months, delivery_coverage
WITH landed AS (
    SELECT bene_mbi_id, enroll_month, enroll_flag, file_name, performance_year, priority, iteration,
        coalesce(
            if(regexp_full_match(part, '\d{4}-\d\d-\d\d') AND part >= '0001', try_cast(part AS DATE), NULL),
            DATE '1970-01-01') AS landed
    FROM (SELECT *, string_split(directory_name, '/')[2] AS part FROM roster_months)),
days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day, row_number() OVER (ORDER BY day) AS number
    FROM (SELECT DISTINCT landed AS day FROM landed)),
governing AS (
    SELECT day, file_name, enroll_month
    FROM delivery_coverage JOIN (SELECT file_name, min(landed) AS came FROM landed GROUP BY ALL) USING (file_name)
    JOIN days ON came <= day
    QUALIFY precedence = min(precedence) OVER (PARTITION BY day, aco_id, enroll_month)),
best AS (
    SELECT * FROM landed JOIN days ON landed <= day
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, bene_mbi_id, enroll_month
        ORDER BY performance_year, priority NULLS LAST, iteration DESC, file_name DESC, landed, enroll_flag DESC)),
states AS (
    SELECT *,
        number - row_number() OVER (PARTITION BY bene_mbi_id, enroll_month, enroll_flag, file_name ORDER BY day) AS run
    FROM best SEMI JOIN governing USING (day, file_name, enroll_month)
    WHERE enroll_flag > 0)
SELECT bene_mbi_id, enroll_month, min(day) AS known_from, arg_max_null(next_day, day) AS known_to,
    enroll_flag, file_name
FROM states
GROUP BY bene_mbi_id, enroll_month, enroll_flag, file_name, run
