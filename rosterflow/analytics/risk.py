"""Risk scores by month, enrollment type and county, and for the settlement population."""

from pyspark.sql import DataFrame

from rosterflow.functions.scores import DEMOGRAPHIC_SCORE, MONTHLY_SCORE, TYPE_SCORE
from rosterflow.operators.listings import explode_listings
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.schemas import DEMOGRAPHIC_SCORES, TYPE_SCORES

SCORE_COLUMNS = [*TYPE_SCORES, "bene_rsk_r_scres", *DEMOGRAPHIC_SCORES]


def compute_monthly_risk(enrolled_listings: DataFrame) -> DataFrame:
    """Select one risk score per enrolled month: the monthly score if present, otherwise the enrollment type score."""
    return explode_listings(enrolled_listings).selectExpr(
        "bene_mbi_id",
        "enroll_month",
        "aco_id",
        "enroll_flag",
        f"coalesce({MONTHLY_SCORE}, {TYPE_SCORE}) AS risk_score",
        f"""CASE WHEN {MONTHLY_SCORE} IS NOT NULL THEN 'monthly'
                 WHEN {TYPE_SCORE} IS NOT NULL THEN 'type' ELSE 'none' END AS score_source""",
        f"{DEMOGRAPHIC_SCORE} AS demographic_score",
    )


def compute_yearly_risk(monthly_risk: DataFrame) -> DataFrame:
    """Compute the mean risk score by ACO, year and enrollment type, and its year-over-year ratio."""
    prior_year_mean_expr = """
        max(mean_score) OVER (
            PARTITION BY aco_id, enroll_flag ORDER BY calendar_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return aggregate_by_keys(
        monthly_risk.selectExpr("*", "year(enroll_month) AS calendar_year"),
        ["aco_id", "calendar_year", "enroll_flag"],
        member_months="count(*)",
        scored_months="count(risk_score)",
        score_sum="sum(risk_score)",
        mean_score="try_divide(double(sum(risk_score)), count(risk_score))",
    ).selectExpr("*", f"try_divide(mean_score, {prior_year_mean_expr}) AS risk_ratio")


def compute_settlement_risk(settlement_rows: DataFrame) -> DataFrame:
    """Compute person-years and mean monthly risk score by ACO, year and enrollment type from settlement rows."""
    group_keys = ["aco_id", "performance_year", "enroll_flag"]
    enrolled_months = (
        settlement_rows.filter("bene_mbi_id IS NOT NULL")
        .selectExpr("*", "posexplode(enrollflags) AS (position, enroll_flag)")
        .filter("enroll_flag > 0")
    )
    return aggregate_by_keys(
        aggregate_by_keys(
            enrolled_months,
            [*group_keys, "bene_mbi_id", "position"],
            score="max(bene_rsk_r_scres[position])",
        ),
        group_keys,
        beneficiaries="count(DISTINCT bene_mbi_id)",
        member_months="count(*)",
        scored_months="count(score)",
        person_years="count(*) / 12",
        mean_score="try_divide(double(sum(score)), count(score))",
    )


def compute_county_shares(person_months: DataFrame) -> DataFrame:
    """Compute each county's share of an ACO's yearly member months, and the ACO's market share and relative risk there.

    Rows are pre-aggregated by person within their existing partitions, so a populous county does not become a hot key.
    """
    group_keys = ["aco_id", "calendar_year", "state_county_cd"]
    score_expr = f"coalesce({MONTHLY_SCORE}, {TYPE_SCORE})"
    agg_exprs = {
        "member_months": "count(*)",
        "scored_months": f"count({score_expr})",
        "score_sum": f"sum({score_expr})",
    }
    with_year = person_months.selectExpr("*", "year(enroll_month) AS calendar_year")
    person_totals = aggregate_by_keys(
        with_year, [*group_keys, "person_id"], **agg_exprs
    )
    county_totals = aggregate_by_keys(
        person_totals,
        group_keys,
        persons="count(*)",
        **{name: f"sum({name})" for name in agg_exprs},
    )
    aco_window, county_window = (
        f"OVER (PARTITION BY {name}, calendar_year)"
        for name in ("aco_id", "state_county_cd")
    )
    county_mean_expr = f"try_divide(double(sum(score_sum) {county_window}), sum(scored_months) {county_window})"
    return county_totals.selectExpr(
        "*", "try_divide(double(score_sum), scored_months) AS mean_score"
    ).selectExpr(
        *group_keys,
        "persons",
        "member_months",
        "member_months / 12 AS person_years",
        f"member_months / sum(member_months) {aco_window} AS county_weight",
        f"member_months / sum(member_months) {county_window} AS market_share",
        "mean_score",
        f"try_divide(mean_score, {county_mean_expr}) AS relative_risk",
    )
