"""Membership analytics: enrollment spans, rollups, churn, retention and demographics.

``person_months`` has one row per ``person_id`` and ``enroll_month``, exploded from ``person_listings``.
The size of a per-person window partition is therefore bounded by the number of calendar months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.months import (
    first_offset,
    last_offset,
    month_index,
    month_start,
)
from rosterflow.operators.enrollment import PUBLISHED_NAMES
from rosterflow.operators.relational import aggregate_by_keys, union_all

DEMOGRAPHICS = [
    "bene_1st_name",
    "bene_last_name",
    "bene_sex_cd",
    "bene_brth_dt",
    "bene_death_dt",
    "state_county_cd",
]

_MONTH = month_index("enroll_month")


def find_consecutive_spans(person_months: DataFrame, *attribute_cols: str) -> DataFrame:
    """Collapse each person's consecutive months with equal attributes into ``from_month`` to ``to_month`` spans."""
    group_keys = ["person_id", *attribute_cols]
    # Gaps and islands: month index minus row number is constant within a run, so it serves as the run id.
    run_id_expr = f"{_MONTH} - row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY enroll_month) AS run"
    with_run_id = person_months.selectExpr(
        *group_keys, f"{_MONTH} AS month", run_id_expr
    )
    return aggregate_by_keys(
        with_run_id,
        [*group_keys, "run"],
        from_month="min(month)",
        to_month="max(month)",
    ).selectExpr(
        "* EXCEPT (run)",
        "from_month - lag(to_month) OVER (PARTITION BY person_id ORDER BY from_month) - 1 AS gap_months",
    )


def spans(person_months: DataFrame) -> DataFrame:
    """Return each person's spans of continuous enrollment with one ACO, and the gap in months before each span."""
    return find_consecutive_spans(person_months, "aco_id").selectExpr(
        "person_id",
        f"{month_start('from_month')} AS span_start",
        f"last_day({month_start('to_month')}) AS span_end",
        "aco_id",
        "to_month - from_month + 1 AS months",
        "gap_months",
    )


def rollup(person_months: DataFrame) -> DataFrame:
    """Aggregate member months, distinct persons and person-years by ACO, year and enrollment type, with subtotals."""
    rollup_cols = ["aco_id", "calendar_year", "enroll_flag"]
    with_year = person_months.selectExpr("*", "year(enroll_month) AS calendar_year")
    return (
        aggregate_by_keys(with_year, ["person_id", *rollup_cols], total="count(*)")
        .rollup(*rollup_cols)
        .agg(
            F.expr(
                "array('type', 'year', 'aco', 'all')[bit_count(grouping_id())] AS level"
            ),
            F.expr("sum(total) AS member_months"),
            F.expr("count(DISTINCT person_id) AS persons"),
        )
        .selectExpr(
            "level",
            *rollup_cols,
            "member_months",
            "persons",
            "member_months / 12 AS person_years",
        )
    )


def compute_churn(person_months: DataFrame, governed_months: DataFrame) -> DataFrame:
    """Count members, joiners, rejoiners, departures and enrollment type changes per ACO and governed month."""
    group_keys = ["aco_id", "enroll_month"]
    member_window = "OVER (PARTITION BY person_id, aco_id ORDER BY enroll_month)"
    transitions = person_months.selectExpr(
        *group_keys,
        f"{_MONTH} - lag({_MONTH}) {member_window} AS since",
        f"lead({_MONTH}) {member_window} - {_MONTH} AS until",
        f"enroll_flag != lag(enroll_flag) {member_window} AS retyped",
    )
    counts = aggregate_by_keys(
        transitions,
        group_keys,
        members="count(*)",
        joined="count_if(NOT since <=> 1)",
        rejoined="count_if(since > 1)",
        leaving="count_if(NOT until <=> 1)",
        type_changed="count_if(since = 1 AND retyped)",
    ).selectExpr(
        "aco_id",
        """stack(2, enroll_month, members, joined, rejoined, 0L, type_changed,
                    add_months(enroll_month, 1), 0L, 0L, 0L, leaving, 0L)
           AS (enroll_month, members, joined, rejoined, departed, type_changed)""",
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in counts.columns
        if name not in group_keys
    }
    combined = union_all(
        [counts, governed_months.selectExpr(*group_keys, "true AS governed")]
    )
    return (
        aggregate_by_keys(
            combined, group_keys, governed="bool_or(governed)", **sum_exprs
        )
        .filter("governed")
        .drop("governed")
    )


def compute_retention(person_months: DataFrame) -> DataFrame:
    """Compute retention for each ACO's monthly cohorts of new members, by months since first enrollment."""
    cumulative_window = "OVER (PARTITION BY person_id, aco_id ORDER BY enroll_month ROWS UNBOUNDED PRECEDING)"
    with_cohort = person_months.selectExpr(
        "aco_id",
        "enroll_month",
        f"min(enroll_month) {cumulative_window} AS cohort_month",
        f"count(*) {cumulative_window} AS months_held",
    ).selectExpr("*", f"{_MONTH} - {month_index('cohort_month')} AS months_since")
    group_keys = ["aco_id", "cohort_month", "months_since"]
    cohort_size_expr = (
        "max(enrolled) OVER (PARTITION BY aco_id, cohort_month) AS cohort_size"
    )
    return (
        aggregate_by_keys(
            with_cohort,
            group_keys,
            enrolled="count(*)",
            continuous="count_if(months_held = months_since + 1)",
        )
        .selectExpr(*group_keys, cohort_size_expr, "enrolled", "continuous")
        .selectExpr("*", "enrolled / cohort_size AS retention")
    )


def build_master_records(person_listings: DataFrame) -> DataFrame:
    """Build one record per person with the latest non-null demographics and distinct counts that reveal conflicts."""
    with_last_month = person_listings.selectExpr(
        "*", f"first_month + {last_offset('months')} AS to_month"
    )
    latest_value_exprs = {
        PUBLISHED_NAMES.get(
            name, name
        ): f"max_by({name}, IF({name} IS NULL, NULL, to_month))"
        for name in [*DEMOGRAPHICS, "aco_id"]
    }
    return aggregate_by_keys(
        with_last_month,
        ["person_id"],
        **latest_value_exprs,
        first_month=month_start(f"min(first_month + {first_offset('months')})"),
        last_month=month_start("max(to_month)"),
        member_months="sum(bit_count(months))",
        listed_ids="bigint(size(collect_set(bene_mbi_id)))",
        birth_dates="bigint(size(collect_set(bene_brth_dt)))",
    )


def summarize_underserved_quintiles(enrolled_months: DataFrame) -> DataFrame:
    """Aggregate member months by ACO, year and Area Deprivation Index quintile, with subsidy and dual status counts."""
    with_quintile = enrolled_months.selectExpr(
        "*",
        "year(enroll_month) AS calendar_year",
        "CASE WHEN adi_natrank BETWEEN 1 AND 100 THEN int(ceil(adi_natrank / 20)) END AS adi_band",
    )
    return aggregate_by_keys(
        with_quintile,
        ["aco_id", "calendar_year", "adi_band"],
        member_months="count(*)",
        beneficiaries="count(DISTINCT bene_mbi_id)",
        lis_months="count_if(bene_lis_status = 1)",
        dual_months="count_if(bene_dual_status = 1)",
        underserved_share="count_if(bene_lis_status = 1 OR bene_dual_status = 1) / count(*)",
    )
