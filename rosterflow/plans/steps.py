"""Jobs that return an intermediate step of the reconciliation, for debugging or downstream use."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import deliveries, enrichment, report_calendar
from rosterflow.operators.enrichment import (
    CARE_COLUMNS,
    DETAIL_COLUMNS,
    SUPPLEMENT_COLUMNS,
)
from rosterflow.operators.listings import (
    explode_window_months,
    explode_masked_months,
    explode_month_numbers,
    with_enroll_flag,
)
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.plans.reports import Reports
from rosterflow.schemas import TURNOVER_REASONS
from rosterflow.sources.inputs import Input

_ROSTER_ROW_COLUMNS = ("bene_mbi_id", "file_name", "delivery_id")


def delivery_catalog(spark: SparkSession, source: Input) -> DataFrame:
    """List the roster files with the organisation, year, period, version and report type parsed from each name."""
    return Reports(spark, source).catalog


def tag_deliveries(spark: SparkSession, source: Input) -> DataFrame:
    """List the files of all six report tables with their parsed file name metadata and row counts."""
    tables = Reports(spark, source).report_tables()
    return union_all(
        deliveries.catalog_files(raw_df).selectExpr(f"'{name}' AS table_name", "*")
        for name, raw_df in tables.items()
    )


def classify_deliveries(spark: SparkSession, source: Input) -> DataFrame:
    """Return each delivery's report type (null if its name is not recognised) and file count."""
    return aggregate_by_keys(
        tag_deliveries(spark, source),
        ["delivery_id", "alr_file_type"],
        file_count="count(file_name)",
    )


def derive_benchmark_parameters(spark: SparkSession, source: Input) -> DataFrame:
    """Derive calendar rows for delivered benchmarks that are missing from the calendar."""
    return deliveries.derive_missing_benchmarks(Reports(spark, source).placed)


def flag_latest_settlement(spark: SparkSession, source: Input) -> DataFrame:
    """List the settlement rosters, flagging the latest delivery for each organisation and year."""
    settlements_df = deliveries.get_settlement_files(Reports(spark, source).catalog)
    return settlements_df.select(
        "file_name",
        "aco_id",
        "performance_year",
        "t_stamp",
        "row_count",
        "is_latest_delivery",
    )


def extend_calendar(spark: SparkSession, source: Input) -> DataFrame:
    """Generate the standard calendar for every year in use, so that missing years can be added."""
    reports = Reports(spark, source)
    return report_calendar.calendar_for_years_in_use(
        reports.catalog, reports.raw("report_calendar")
    )


def delivery_coverage(spark: SparkSession, source: Input) -> DataFrame:
    """Rank the reports covering each organisation and month by precedence, to explain which one governs."""
    return deliveries.month_coverage(Reports(spark, source).placed).selectExpr(
        "file_name",
        "enroll_month",
        "month_number",
        "aco_id",
        "performance_year",
        "t_stamp",
        "alr_file_type",
        "priority",
        "precedence",
    )


def unpivot_enroll_flags(spark: SparkSession, source: Input) -> DataFrame:
    """Unpivot each roster row's twelve enrollment flags into twelve rows, including for files with no window."""
    roster_df = Reports(spark, source).staged(
        "raw_assigned", "bene_mbi_id", "file_name", "enrollflags"
    )
    return with_enroll_flag(explode_month_numbers(roster_df))


def place_months(spark: SparkSession, source: Input) -> DataFrame:
    """Map each enrollment flag to its calendar month, for non-settlement reports that have a window."""
    months_df = with_enroll_flag(
        explode_window_months(Reports(spark, source).versions("enrollflags"))
    )
    return months_df.select(
        "bene_mbi_id",
        "file_name",
        "month_number",
        "enroll_month",
        "enroll_flag",
        "priority",
    )


def top_practice(spark: SparkSession, source: Input) -> DataFrame:
    """Select the practice with the most primary care services for each beneficiary and delivery."""
    return enrichment.top_practices(Reports(spark, source).staged("raw_practices"))


def top_provider(spark: SparkSession, source: Input) -> DataFrame:
    """Select the provider with the most services for each beneficiary, practice and delivery."""
    return enrichment.top_providers(Reports(spark, source).staged("raw_providers"))


def latest_turnover(spark: SparkSession, source: Input) -> DataFrame:
    """Return the latest turnover reasons for each beneficiary and performance year."""
    return Reports(spark, source).turnover_reasons


def attach_practice_provider(spark: SparkSession, source: Input) -> DataFrame:
    """Join each roster row to the top practice in the same delivery and to that practice's top provider."""
    reports = Reports(spark, source)
    roster_df = reports.staged("raw_assigned", *_ROSTER_ROW_COLUMNS)
    enriched_df = enrichment.enrich(
        roster_df, [reports.care()], enrichment.find_hot_delivery_keys(roster_df, [])
    )
    return enriched_df.select(*_ROSTER_ROW_COLUMNS, *CARE_COLUMNS)


def attach_supplements(spark: SparkSession, source: Input) -> DataFrame:
    """Join each roster row to the voluntary alignment and underserved measures from the same delivery."""
    reports = Reports(spark, source)
    enriched_df = enrichment.enrich(
        reports.staged("raw_assigned", *_ROSTER_ROW_COLUMNS),
        reports.supplements(),
        reports.hot_keys,
    )
    return enriched_df.select(*_ROSTER_ROW_COLUMNS, *SUPPLEMENT_COLUMNS)


def enriched_roster(spark: SparkSession, source: Input) -> DataFrame:
    """Join each roster row to the practice, provider, alignment and underserved measures from the same delivery."""
    reports = Reports(spark, source)
    return reports.enrich(reports.staged("raw_assigned", *_ROSTER_ROW_COLUMNS)).select(
        *_ROSTER_ROW_COLUMNS, *DETAIL_COLUMNS
    )


def attach_turnover(spark: SparkSession, source: Input) -> DataFrame:
    """Join each beneficiary and year in the ranked roster files to that year's latest turnover reasons, if any."""
    reports = Reports(spark, source)
    roster_counts_df = aggregate_by_keys(
        reports.versions(), enrichment.TURNOVER_KEY, roster_rows="count(*)"
    )
    return enrichment.attach_turnover(
        roster_counts_df, reports.turnover_reasons
    ).select(*roster_counts_df.columns, *TURNOVER_REASONS)


def resolve_person_ids(spark: SparkSession, source: Input) -> DataFrame:
    """Return each enrolled month with the person's current id, before person-months are deduplicated."""
    months_df = explode_masked_months(Reports(spark, source).resolved())
    return months_df.select("bene_mbi_id", "enroll_month", "person_id", "retired")
