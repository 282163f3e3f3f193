-- uses: person_months
WITH marked AS (
    SELECT *, date_diff('month', lag(enroll_month) OVER along, enroll_month) - 1 AS gap,
        coalesce(gap > 0 OR aco_id != lag(aco_id) OVER along, true) AS starts
    FROM person_months WINDOW along AS (PARTITION BY person_id ORDER BY enroll_month)
)
SELECT person_id, min(enroll_month) AS span_start, last_day(max(enroll_month)) AS span_end, aco_id,
    count(*)::INTEGER AS months, first(gap ORDER BY enroll_month)::INTEGER AS gap_months
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY person_id ORDER BY enroll_month) AS span FROM marked)
GROUP BY person_id, span, aco_id
