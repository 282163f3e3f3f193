"""Audits of the ID crosswalk and of identity resolution from beneficiary IDs to persons."""

from pyspark.sql import DataFrame

from rosterflow.audits.findings import label_failures
from rosterflow.functions.months import format_year_month
from rosterflow.operators.crosswalk import get_active_links, filter_complete_pairs
from rosterflow.operators.hot_keys import skew_aware_left_joins, find_hot_keys
from rosterflow.operators.listings import explode_masked_months
from rosterflow.operators.relational import aggregate_by_keys, count_by_month
from rosterflow.sources.scratch import checkpoint


def find_crosswalk_issues(
    raw_crosswalk: DataFrame, latest_id_changes: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return retired IDs whose mapping changed, was withdrawn, takes multiple hops or leads to a cycle."""
    target_counts = aggregate_by_keys(
        get_active_links(filter_complete_pairs(raw_crosswalk)),
        ["prvs_num"],
        targets="count(DISTINCT crnt_num)",
    )
    retired_ids = target_counts.join(
        latest_id_changes.selectExpr("prvs_num", "crnt_num AS newest_target"),
        "prvs_num",
    ).join(crosswalk.select("prvs_num", "hops"), "prvs_num", "left")
    issue_conditions = {
        "several_targets": "targets > 1",
        "withdrawn": "newest_target = prvs_num",
        "chain": "hops > 1",
        "cycle": "newest_target != prvs_num AND hops IS NULL",
    }
    return label_failures(retired_ids, issue_conditions, "issue").select(
        "prvs_num", "issue", "targets", "newest_target"
    )


def find_duplicate_persons(resolved: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the months in which a person is enrolled under several IDs and would be double-counted."""
    with_id_changes = resolved.join(
        crosswalk.selectExpr("crnt_num AS person_id").distinct(),
        "person_id",
        "left_semi",
    )
    return aggregate_by_keys(
        explode_masked_months(with_id_changes),
        ["person_id", "enroll_month"],
        id_count="count(*)",
        first_mbi="min(bene_mbi_id)",
        last_mbi="max(bene_mbi_id)",
    ).filter("id_count > 1")


def find_attribution_gaps(
    enrolled: DataFrame, attribution: DataFrame, raw_crosswalk: DataFrame
) -> DataFrame:
    """Return mismatches between attribution and what a consumer gets by joining enrollment to the raw crosswalk.

    That join follows a single hop over every pair ever reported, so chains, cycles and corrections
    appear as mismatches. ``attribution`` has one row per ``person_id`` and ``enroll_month``.
    """
    id_pairs = checkpoint(
        get_active_links(filter_complete_pairs(raw_crosswalk))
        .toDF("bene_mbi_id", "crnt_num")
        .distinct()
    )
    hot_keys = find_hot_keys({1: id_pairs}, ["bene_mbi_id"])
    joined_df = skew_aware_left_joins(
        [enrolled.filter("bene_mbi_id IS NOT NULL"), id_pairs],
        ["bene_mbi_id"],
        hot_keys,
    )
    eligibility = joined_df.selectExpr(
        "coalesce(crnt_num, bene_mbi_id) AS person_id", "first_month", "months"
    )
    dfs_to_compare = {
        "eligible": explode_masked_months(eligibility),
        "attributed": attribution.filter("person_id IS NOT NULL"),
    }
    failure_conditions = {
        "no_attribution": "attributed = 0",
        "no_eligibility": "eligible = 0",
        "repeated": "attributed > 1",
    }
    mismatches = label_failures(
        count_by_month(dfs_to_compare, ["person_id"]), failure_conditions
    )
    retired_id_rows = attribution.join(
        id_pairs.selectExpr("bene_mbi_id AS person_id").distinct(),
        "person_id",
        "left_semi",
    )
    columns = ["person_id", f"{format_year_month('enroll_month')} AS year_month"]
    return mismatches.selectExpr(*columns, "failure").union(
        retired_id_rows.selectExpr(*columns, "'retired_id' AS failure").distinct()
    )
