"""Audit jobs. Each reads the input tables at ``source`` and returns its findings.

Audits of derived tables recompute them from the input, or read the stored tables if a ``published`` output is given.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from rosterflow.audits import (
    constraints,
    data_tests,
    deliveries,
    enrollment,
    identities,
    outside_views,
    raw_tables,
)
from rosterflow.audits.published import PublishedReports
from rosterflow.functions.months import parse_year_month
from rosterflow.operators.attribution import dedupe_person_months
from rosterflow.operators.crosswalk import resolve_person_ids
from rosterflow.operators.deliveries import governing_files
from rosterflow.operators.enrichment import enrich
from rosterflow.operators.listings import (
    explode_window_months,
    explode_masked_months,
    explode_listings,
)
from rosterflow.operators.relational import union_all
from rosterflow.plans.output import NAMESPACES, Output
from rosterflow.plans.reports import Reports
from rosterflow.schemas import TURNOVER_REASONS, TYPE_SCORES
from rosterflow.session import run_concurrently
from rosterflow.sources.inputs import Input
from rosterflow.sources.scratch import checkpoint, checkpoint_lookup_table

log = logging.getLogger(__name__)

# The calendar often lags behind the deliveries, which should not fail routine runs.
DEFAULT_SEVERITY_OVERRIDES = MappingProxyType({"unplaced_deliveries": "warn"})

_REQUIRED_COLUMNS = {
    "enrollment": ["enroll_flag", "current_bene_mbi_id"],
    "settlement_population": [
        "delivery_id",
        "is_latest_delivery",
        "bene_mbi_id",
        "period_start_date",
    ],
}


def unplaced_deliveries_of(reports: Reports) -> DataFrame:
    """Return deliveries in the roster and turnover tables that have no matching file parameters."""
    file_name_dfs = [
        reports.file_names("raw_assigned"),
        reports.file_names("raw_turnover"),
    ]
    return deliveries.unplaced_deliveries(file_name_dfs, reports.parameters)


def _build_history(reports: Reports) -> DataFrame:
    reports.prepare("files", "hot_keys")
    return explode_window_months(
        enrich(reports.versions(), reports.supplements(), reports.hot_keys)
    )


def _build_settlement_population(reports: Reports) -> DataFrame:
    reports.prepare("settlements", "hot_keys")
    return enrich(
        reports.roster_of(reports.settlements),
        reports.supplements(reports.settlements),
        reports.hot_keys,
    )


def _build_enrollment(reports: Reports) -> DataFrame:
    return explode_listings(reports.enrolled()).selectExpr(
        "bene_mbi_id AS current_bene_mbi_id",
        "enroll_month AS enrollment_start_date",
        "enroll_flag",
    )


# Each builder returns all rows of its relation, but skips the columns and joins that no check needs.
_RELATION_BUILDERS: dict[str, Callable[[Reports], DataFrame]] = {
    "assignment_history": _build_history,
    "file_parameters": lambda reports: reports.parameters,
    "governing_file": lambda reports: governing_files(reports.placed),
    "settlement_population": _build_settlement_population,
    "enrollment": _build_enrollment,
    "unplaced_deliveries": unplaced_deliveries_of,
}


def _load_reports(
    spark: SparkSession, source: Input, published: Output | None
) -> Reports:
    return (
        PublishedReports(spark, source, published)
        if published
        else Reports(spark, source)
    )


def _load_relation(reports: Reports, published: Output | None, name: str) -> DataFrame:
    return (
        published.table(name).read()
        if published and name in NAMESPACES
        else _RELATION_BUILDERS[name](reports)
    )


def _load_relations(
    spark: SparkSession, source: Input, published: Output | None, names: Collection[str]
) -> dict[str, DataFrame]:
    reports = _load_reports(spark, source, published)
    dfs = run_concurrently(
        spark, (partial(_load_relation, reports, published, name) for name in names)
    )
    return dict(zip(names, dfs, strict=True))


def _audit_each_table(
    spark: SparkSession, source: Input, audit: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    tables = Reports(spark, source).report_tables()
    return union_all(
        audit(raw_df, name).selectExpr(f"'{name}' AS table_name", "*")
        for name, raw_df in tables.items()
    )


def check_source_tables(spark: SparkSession, source: Input) -> DataFrame:
    """Summarize the six report tables, failing if a table or column is missing."""
    return _audit_each_table(spark, source, raw_tables.table_summary)


def audit_cast_failures(spark: SparkSession, source: Input) -> DataFrame:
    """List the numbers and dates that staging cannot parse, before they become nulls or fail a strict run."""
    return _audit_each_table(spark, source, raw_tables.unreadable_values)


def audit_identifier_formats(spark: SparkSession, source: Input) -> DataFrame:
    """Find files whose beneficiary, practice or provider IDs were corrupted during ingestion."""
    return _audit_each_table(spark, source, raw_tables.damaged_identifiers)


def audit_repeated_source_rows(spark: SparkSession, source: Input) -> DataFrame:
    """Find files that were loaded twice or have duplicate keys, which cause fan-out in history and settlements."""
    return _audit_each_table(spark, source, raw_tables.repeated_rows)


def audit_delivery_tables(spark: SparkSession, source: Input) -> DataFrame:
    """Check that each delivery includes all its tables and that their beneficiary IDs match its roster."""
    return deliveries.compute_delivery_table_overlap(
        Reports(spark, source).report_tables()
    )


def audit_unplaced_deliveries(
    spark: SparkSession, source: Input, severity: str = "error"
) -> DataFrame:
    """List deliveries with no reporting window, and log their count at ``severity`` (``error`` or ``warn``)."""
    log_level = data_tests.LOG_LEVELS[
        data_tests.resolve_severities(severity)["unplaced_deliveries"]
    ]
    unmatched_df = checkpoint(unplaced_deliveries_of(Reports(spark, source)))
    if count := unmatched_df.count():
        log.log(
            log_level,
            "%d deliveries cannot be placed, so their months are missing from enrollment",
            count,
        )
    return unmatched_df


def audit_calendar(spark: SparkSession, source: Input) -> DataFrame:
    """Find calendar rows with an invalid window or priority."""
    return deliveries.find_calendar_errors(
        Reports(spark, source).raw("report_calendar")
    )


def audit_missing_reports(spark: SparkSession, source: Input) -> DataFrame:
    """List the initial and quarterly reports that an active ACO has not received."""
    reports = Reports(spark, source)
    return deliveries.find_missing_reports(
        reports.catalog, reports.raw("report_calendar")
    )


def run_data_tests(
    spark: SparkSession,
    source: Input,
    severities: Mapping[str, str] = DEFAULT_SEVERITY_OVERRIDES,
    published: Output | None = None,
) -> DataFrame:
    """Run the ten data tests and return their results, without publishing anything.

    Tests not listed in ``severities`` default to ``error``. All results are returned even if tests fail;
    pass them to ``data_tests.raise_on_error`` to raise on a failure, as the CLI does.
    """
    resolved_severities = data_tests.resolve_severities(overrides=severities)
    return data_tests.build_test_results(
        data_tests.find_failures(
            _load_relations(spark, source, published, _RELATION_BUILDERS)
        ),
        resolved_severities,
    )


def audit_unique_keys(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """List the duplicate keys in the derived tables, as up to three string columns."""
    relations = _load_relations(spark, source, published, data_tests.UNIQUE_KEYS)
    return union_all(
        constraints.find_duplicate_keys(relations[name], keys, month_col).selectExpr(
            f"'{name}' AS relation",
            *(
                f"string({key}) AS key_{position}"
                for position, key in zip((1, 2, 3), [*keys, "NULL"])
            ),
            "row_count",
        )
        for name, (keys, month_col) in data_tests.UNIQUE_KEYS.items()
    )


def audit_not_null(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Count the nulls in the required columns of the published tables."""
    relations = _load_relations(spark, source, published, _REQUIRED_COLUMNS)
    return union_all(
        constraints.count_nulls(relations[name], columns).selectExpr(
            f"'{name}' AS relation", "*"
        )
        for name, columns in _REQUIRED_COLUMNS.items()
    )


def audit_accepted_values(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """List the published codes that are not among their column's accepted values."""
    relations = _load_relations(spark, source, published, data_tests.ACCEPTED_VALUES)
    return union_all(
        constraints.find_unaccepted_values(relations[name], *check).selectExpr(
            f"'{name}' AS relation", "*"
        )
        for name, check in data_tests.ACCEPTED_VALUES.items()
    )


def audit_history_completeness(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Find (file, ID) pairs without exactly twelve months in history; fail if a disallowed file governs a month."""
    reports = _load_reports(spark, source, published)
    disallowed_files, history = run_concurrently(
        spark,
        [
            lambda: checkpoint_lookup_table(
                enrollment.find_disallowed_files(reports.catalog, reports.parameters)
            ),
            lambda: _load_relation(reports, published, "assignment_history"),
        ],
    )
    if (
        invalid_row := _load_relation(reports, published, "governing_file")
        .join(disallowed_files, "file_name", "left_semi")
        .first()
    ):
        raise data_tests.DataTestFailure(
            f"{invalid_row.file_name} governs a month, but is a settlement or unplaced"
        )
    return enrollment.find_incomplete_history(history, disallowed_files)


def audit_provenance(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Check that each month's enrollment comes from its governing file, and count the eligible IDs that were dropped."""
    reports = _load_reports(spark, source, published)
    return enrollment.check_provenance(
        explode_masked_months(reports.enrolled()), reports.roster(), reports.files
    )


def audit_turnover_conflicts(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Find beneficiaries reported as both enrolled and dropped in the same delivery."""
    reports = _load_reports(spark, source, published)
    turnover = reports.detail(
        "raw_turnover", TURNOVER_REASONS, reports.governing_deliveries()
    )
    return enrollment.find_turnover_conflicts(reports.enrolled(), turnover)


def audit_score_columns(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Find enrolled months whose risk score is missing or in the wrong column for the report type."""
    return enrollment.find_score_errors(
        _load_reports(spark, source, published).enrolled(
            *TYPE_SCORES, "bene_rsk_r_scres"
        )
    )


def audit_vital_dates(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Find enrolled months that have no birth date or fall after the month of death."""
    return enrollment.find_vital_date_errors(
        _load_reports(spark, source, published).enrolled(
            "bene_brth_dt", "bene_death_dt"
        )
    )


def audit_cross_aco_overlap(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Find beneficiary months that are claimed by several ACOs or dropped when the ACOs are built together."""
    reports = _load_reports(spark, source, published)
    return enrollment.find_cross_aco_overlap(
        reports.enrolled_by_aco(), reports.enrolled()
    )


def audit_settlement_totals(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Reconcile each delivery in the settlement population with its roster file."""
    reports = _load_reports(spark, source, published)
    population = _load_relation(reports, published, "settlement_population")
    return enrollment.reconcile_settlement_totals(
        population, reports.roster_of(reports.settlements)
    )


def audit_crosswalk(spark: SparkSession, source: Input) -> DataFrame:
    """List retired IDs whose mapping changed, was withdrawn, takes multiple hops or leads to a cycle."""
    reports = Reports(spark, source)
    return identities.find_crosswalk_issues(
        reports.raw("raw_crosswalk"), reports.newest_id_changes, reports.crosswalk
    )


def audit_duplicate_persons(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Find people who are enrolled under several IDs in the same month."""
    reports = _load_reports(spark, source, published)
    return identities.find_duplicate_persons(
        reports.resolved().filter("bene_mbi_id IS NOT NULL"), reports.crosswalk
    )


def audit_attribution_coverage(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Check that attribution has the person and month keys that downstream consumers will join on."""
    reports = _load_reports(spark, source, published)
    enrolled, crosswalk = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                reports.enrolled().select(
                    "bene_mbi_id", "first_month", "months", "version_rank"
                )
            ),
            lambda: reports.crosswalk,
        ],
    )
    if published:
        published_attribution = published.table("provider_attribution").read()
        attribution = published_attribution.selectExpr(
            "person_id", f"{parse_year_month('year_month')} AS enroll_month"
        )
    else:
        # Skip the practice and provider lookups, since they neither add nor remove attribution rows.
        attribution = explode_masked_months(
            checkpoint(dedupe_person_months(resolve_person_ids(enrolled, crosswalk)))
        )
    return identities.find_attribution_gaps(
        enrolled, attribution, reports.raw("raw_crosswalk")
    )


def audit_enrollment_spans(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Reconcile enrollment with the ACOs' expected coverage spans, month by month."""
    reports = _load_reports(spark, source, published)
    return outside_views.reconcile_spans(
        reports.enrolled(), reports.raw("coverage_spans")
    )


def audit_member_months(
    spark: SparkSession, source: Input, published: Output | None = None
) -> DataFrame:
    """Reconcile enrollment with the claims feed's member months, person by person."""
    reports = _load_reports(spark, source, published)
    return outside_views.reconcile_claims_feed(
        reports.resolved(), reports.raw("feed_member_months"), reports.crosswalk
    )
