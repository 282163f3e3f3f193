-- uses: enrolled_months
WITH months AS (
    SELECT unnest(generate_series(min(enroll_month), max(enroll_month), INTERVAL 1 MONTH))::DATE AS enroll_month
    FROM enrolled_months
), expected AS (
    SELECT bene_mbi_id, enroll_month
    FROM coverage_spans JOIN months
        ON last_day(enroll_month) >= span_start AND enroll_month <= coalesce(span_end, DATE '9999-12-31')
    WHERE bene_mbi_id IS NOT NULL AND (span_end IS NULL OR span_end >= span_start)
), enrolled AS (
    SELECT bene_mbi_id, enroll_month FROM enrolled_months WHERE bene_mbi_id IS NOT NULL
)
SELECT *, 'missing' AS failure FROM (FROM expected EXCEPT FROM enrolled)
UNION ALL SELECT *, 'unexpected' FROM (FROM enrolled EXCEPT FROM expected)
