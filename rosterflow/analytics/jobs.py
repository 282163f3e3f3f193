"""Analytics jobs. Each reads the input tables from ``source`` and returns a report as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.analytics import (
    conditions,
    membership,
    networks,
    providers,
    risk,
    rosters,
    sketches,
)
from rosterflow.operators.crosswalk import resolve_person_ids
from rosterflow.operators.deliveries import get_settlement_files
from rosterflow.operators.enrichment import attach_details, one_per_delivery
from rosterflow.operators.listings import explode_masked_months, explode_listings
from rosterflow.plans.output import Output
from rosterflow.plans.reports import Reports
from rosterflow.schemas import TURNOVER_REASONS, UNDERSERVED_MEASURES
from rosterflow.session import run_concurrently
from rosterflow.sources.inputs import Input
from rosterflow.sources.scratch import checkpoint_lookup_table


def _get_attributed_persons(reports: Reports, *value_cols: str) -> DataFrame:
    return reports.attributed(*value_cols).filter("person_id IS NOT NULL")


def person_months(spark: SparkSession, source: Input) -> DataFrame:
    """Build one eligibility row per person and month for claims analytics, resolving beneficiary ids to persons."""
    enrolled_months = explode_listings(Reports(spark, source).people())
    return enrolled_months.selectExpr(
        "person_id", "enroll_month", "bene_mbi_id", "aco_id", "enroll_flag", "file_name"
    )


def enrollment_spans(spark: SparkSession, source: Input) -> DataFrame:
    """Merge each person's enrolled months into spans of continuous enrollment with one ACO."""
    return membership.spans(person_months(spark, source))


def member_month_rollup(spark: SparkSession, source: Input) -> DataFrame:
    """Report member months, person-years and distinct persons at four rollup levels."""
    return membership.rollup(person_months(spark, source))


def monthly_churn(spark: SparkSession, source: Input) -> DataFrame:
    """Compute monthly membership and churn per ACO. A beneficiary id change does not count as churn."""
    reports = Reports(spark, source)
    return membership.compute_churn(
        explode_listings(reports.people()),
        explode_masked_months(reports.files, "governed_months"),
    )


def cohort_retention(spark: SparkSession, source: Input) -> DataFrame:
    """Compute retention for each ACO's monthly cohorts of new members."""
    return membership.compute_retention(person_months(spark, source))


def person_master(spark: SparkSession, source: Input) -> DataFrame:
    """Build one current master record per person, using governing reports only."""
    return membership.build_master_records(
        Reports(spark, source).people(*membership.DEMOGRAPHICS)
    )


def underserved_profile(spark: SparkSession, source: Input) -> DataFrame:
    """Profile each ACO's member months by Area Deprivation Index, low-income subsidy and dual eligibility."""
    reports = Reports(spark, source)
    measures = reports.detail(
        "raw_underserved", UNDERSERVED_MEASURES, reports.governing_deliveries()
    )
    return membership.summarize_underserved_quintiles(
        explode_masked_months(
            attach_details(reports.enrolled(), one_per_delivery(measures))
        )
    )


def provider_panels(spark: SparkSession, source: Input) -> DataFrame:
    """Compute each provider's monthly panel size and rank. Unattributed members form separate panels."""
    return providers.compute_panel_sizes(
        explode_masked_months(_get_attributed_persons(Reports(spark, source)))
    )


def attribution_spells(spark: SparkSession, source: Input) -> DataFrame:
    """Collapse monthly attribution into effective-dated spells, each with its start reason and previous practice."""
    return providers.build_attribution_spells(
        explode_masked_months(_get_attributed_persons(Reports(spark, source)))
    )


def practice_scorecard(spark: SparkSession, source: Input) -> DataFrame:
    """Compare each ACO's practices on size, risk and patient retention, by year."""
    reports = Reports(spark, source)
    attributed_months = explode_listings(
        _get_attributed_persons(reports, *risk.SCORE_COLUMNS)
    )
    return providers.build_practice_scorecard(
        attributed_months, explode_masked_months(reports.files, "governed_months")
    )


def voluntary_alignment(spark: SparkSession, source: Input) -> DataFrame:
    """Compare voluntarily aligned members' chosen practice and provider with their attribution, by month."""
    reports = Reports(spark, source)
    alignment_flags = one_per_delivery(
        reports.detail(
            "raw_assignable", ["va_selection_only"], reports.governing_deliveries()
        )
    )
    person_listings = _get_attributed_persons(reports, "in_va_max", "va_tin", "va_npi")
    return providers.compare_alignment_to_attribution(
        attach_details(person_listings, alignment_flags)
    )


def service_area(spark: SparkSession, source: Input) -> DataFrame:
    """Report each ACO's membership, market share and relative risk by county and year."""
    return risk.compute_county_shares(
        explode_listings(
            Reports(spark, source).people("state_county_cd", *risk.SCORE_COLUMNS)
        )
    )


def shared_patient_pairs(
    spark: SparkSession, source: Input, at_least: int = 2
) -> DataFrame:
    """Find provider pairs that share beneficiaries in governing deliveries, which attribution alone does not show."""
    reports = Reports(spark, source)
    columns = ["performance_year", "npi_used", "pcs_count"]
    return providers.shared_patients(
        reports.detail("raw_providers", columns, reports.governing_deliveries()),
        at_least,
    )


def identity_clusters(spark: SparkSession, source: Input) -> DataFrame:
    """Cluster all ids ever linked by the crosswalk, exposing clusters that resolve to more than one person."""
    reports = Reports(spark, source)
    components, crosswalk = run_concurrently(
        spark,
        [
            lambda: networks.find_id_components(reports.raw("raw_crosswalk")),
            lambda: reports.crosswalk,
        ],
    )
    return networks.add_cluster_stats(components, crosswalk)


def practice_networks(spark: SparkSession, source: Input) -> DataFrame:
    """Group practices that share providers into care networks."""
    return networks.build_care_networks(Reports(spark, source).raw("raw_providers"))


def assignable_not_assigned(spark: SparkSession, source: Input) -> DataFrame:
    """List the beneficiaries who are assignable but not assigned in each ACO's latest governing report."""
    reports = Reports(spark, source)
    return rosters.find_assignable_prospects(
        reports.detail("raw_assignable", ["va_selection_only"]),
        reports.detail("raw_assigned", []),
        checkpoint_lookup_table(
            rosters.get_current_deliveries(reports.governing_deliveries())
        ),
        reports.enrolled_by_aco(),
    )


def redelivery_changes(spark: SparkSession, source: Input) -> DataFrame:
    """List the beneficiaries added, removed or changed in each redelivered report relative to its previous version."""
    reports = Reports(spark, source)
    version_pairs = checkpoint_lookup_table(
        rosters.pair_consecutive_versions(reports.catalog)
    )
    return rosters.diff_report_versions(
        reports.roster_of(version_pairs, *rosters.COMPARED_COLUMNS)
    )


def quarterly_turnover(spark: SparkSession, source: Input) -> DataFrame:
    """Count beneficiaries retained, added and dropped between consecutive quarterly rosters, with drop reasons."""
    reports = Reports(spark, source)
    quarter_pairs = checkpoint_lookup_table(
        rosters.pair_consecutive_quarters(reports.catalog)
    )
    assigned = reports.staged("raw_assigned", "bene_mbi_id", "file_name")
    return rosters.compute_quarterly_turnover(
        assigned, reports.detail("raw_turnover", TURNOVER_REASONS), quarter_pairs
    )


def month_restatements(spark: SparkSession, source: Input) -> DataFrame:
    """Find beneficiary months with conflicting enrollment flags across overlapping reports."""
    reports = Reports(spark, source)
    return rosters.find_restated_months(
        reports.versions("enrollflags"), reports.enrolled()
    )


def settlement_vs_enrollment(spark: SparkSession, source: Input) -> DataFrame:
    """Compare each year's final settlement with the enrollment built from the earlier reports."""
    reports = Reports(spark, source)
    settlements, person_listings = run_concurrently(
        spark, [lambda: reports.settlements, reports.people]
    )
    final_settlements = settlements.filter(
        r"is_latest_delivery AND performance_year RLIKE r'^\d{4}\z'"
    )
    settlement_rows = reports.roster_of(final_settlements, "enrollflags").filter(
        "bene_mbi_id IS NOT NULL"
    )
    return rosters.compare_settlement_to_enrollment(
        resolve_person_ids(settlement_rows, reports.crosswalk),
        person_listings,
        final_settlements,
    )


def settlement_risk_scores(spark: SparkSession, source: Input) -> DataFrame:
    """Summarize risk scores for the final settlement population, independently of enrollment."""
    reports = Reports(spark, source)
    final_settlements = checkpoint_lookup_table(
        get_settlement_files(reports.catalog).filter("is_latest_delivery")
    )
    return risk.compute_settlement_risk(
        reports.roster_of(final_settlements, "enrollflags", "bene_rsk_r_scres")
    )


def member_month_risk(spark: SparkSession, source: Input) -> DataFrame:
    """Select the applicable risk score for each enrolled month, preserving all 14 decimal places."""
    return risk.compute_monthly_risk(
        Reports(spark, source).enrolled(*risk.SCORE_COLUMNS)
    )


def risk_by_enrollment_type(spark: SparkSession, source: Input) -> DataFrame:
    """Compute each ACO's mean risk score by enrollment type and year, weighted by member months."""
    return risk.compute_yearly_risk(member_month_risk(spark, source))


def condition_prevalence(spark: SparkSession, source: Input) -> DataFrame:
    """Compute condition prevalence by ACO and year, counting each person once per year."""
    person_listings = Reports(spark, source).people(*conditions.CONDITION_COLUMNS)
    return conditions.compute_prevalence(
        conditions.get_year_end_records(person_listings)
    )


def condition_recapture_gaps(spark: SparkSession, source: Input) -> DataFrame:
    """List prior-year conditions that are no longer flagged, with the attributed practice for follow-up."""
    person_listings = _get_attributed_persons(
        Reports(spark, source), *conditions.CONDITION_COLUMNS
    )
    return conditions.find_recapture_gaps(
        conditions.get_year_end_records(person_listings)
    )


def condition_pairs(spark: SparkSession, source: Input) -> DataFrame:
    """Compute co-occurrence counts and lift to identify conditions that occur together more often than by chance."""
    person_listings = Reports(spark, source).people(*conditions.CONDITION_COLUMNS)
    return conditions.compute_co_occurrence(
        conditions.get_year_end_records(person_listings)
    )


def approx_distinct_beneficiaries(
    spark: SparkSession,
    source: Input,
    output: str | None = None,
    add_to_published: bool = False,
) -> DataFrame:
    """Build and publish per-practice sketches, then use them to estimate distinct beneficiary counts.

    With ``add_to_published``, ``source`` holds only new deliveries, which are merged into the published sketches.
    """
    sketch_table = Output(spark, output).table("practice_summaries")
    practice_sketches = sketches.build_practice_sketches(
        Reports(spark, source).raw("raw_providers")
    )
    if add_to_published:
        practice_sketches = sketches.merge_sketches(
            sketch_table.read(), practice_sketches
        )
    return sketches.estimate_distinct_beneficiaries(
        sketch_table.replace(practice_sketches).read()
    )


def approx_risk_percentiles(spark: SparkSession, source: Input) -> DataFrame:
    """Estimate risk score percentiles by year and enrollment type, for setting high-risk thresholds."""
    return sketches.estimate_risk_percentiles(member_month_risk(spark, source))


def approx_column_profile(spark: SparkSession, source: Input) -> DataFrame:
    """Profile all roster columns to detect any left empty, constant or truncated by a file layout change."""
    return sketches.profile_columns(Reports(spark, source).raw("raw_assigned"))


def approx_similar_rosters(spark: SparkSession, source: Input) -> DataFrame:
    """Find roster files with nearly identical beneficiary sets, such as duplicates delivered under the wrong name."""
    return sketches.find_similar_rosters(Reports(spark, source).raw("raw_assigned"))
