"""Audits that validate the report calendar and check deliveries against it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.audits.findings import label_failures
from rosterflow.functions.file_names import name_field
from rosterflow.operators.deliveries import catalog_files, join_file_parameters
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.operators.report_calendar import CALENDAR_KEY


def unplaced_deliveries(
    raw_tables: Sequence[DataFrame], parameters: DataFrame
) -> DataFrame:
    """Return deliveries with no matching ``parameters`` row. Their months are silently missing from enrollment."""
    files = catalog_files(
        union_all(raw_df.select("file_name") for raw_df in raw_tables)
    )
    unmatched_df = join_file_parameters(files, parameters, "left_anti")
    return unmatched_df.selectExpr(
        "delivery_id", "performance_year", "file_period", "alr_file_type"
    ).distinct()


def find_calendar_errors(calendar: DataFrame) -> DataFrame:
    """Return calendar rows whose window or priority would map monthly flags to the wrong months."""

    def starts_outside_january(year_col: str) -> str:
        return (
            f"(month(period_start_date) != 1 OR year(period_start_date) != {year_col})"
        )

    failure_conditions = {
        "not_twelve_months": """
            day(period_start_date) != 1 OR date_add(period_end_date, 1) != add_months(period_start_date, 12)""",
        "benchmark_off_year": f"file_type = 'benchmark' AND {starts_outside_january('report_year')}",
        "bad_settlement": f"""
            file_type = 'settlement'
            AND ({starts_outside_january("performance_year")} OR report_year != performance_year OR priority IS NOT NULL)""",
        "missing_priority": "file_type != 'settlement' AND priority IS NULL",
    }
    return label_failures(calendar, failure_conditions).select(
        *CALENDAR_KEY, "failure", "period_start_date", "period_end_date"
    )


def find_missing_reports(catalog: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the initial and quarterly reports an ACO is missing for years in which it received others.

    A report is ``overdue`` once a report with a later window has been received.
    """
    expected = calendar.filter("file_type IN ('initial', 'quarterly')")
    received = join_file_parameters(catalog, expected).withColumn(
        "performance_year", F.col("performance_year").try_cast("int")
    )
    active_aco_years = aggregate_by_keys(
        received,
        ["aco_id", "performance_year"],
        received="collect_set(array(file_period, alr_file_type))",
        latest_in_year="max(period_end_date)",
    ).selectExpr("*", "max(latest_in_year) OVER (PARTITION BY aco_id) AS latest")
    return (
        active_aco_years.join(expected, "performance_year")
        .filter("NOT array_contains(received, array(file_period, file_type))")
        .selectExpr(
            "aco_id",
            *CALENDAR_KEY,
            "period_end_date",
            "latest > period_end_date AS overdue",
        )
    )


def compute_delivery_table_overlap(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and beneficiary ID overlap with the roster for each delivery and supplemental table."""
    combined_df = union_all(
        raw_df.selectExpr(
            name_field("delivery_id"), "bene_mbi_id", f"{table_index} AS table_number"
        )
        for table_index, raw_df in enumerate(raw_tables.values())
    ).filter("delivery_id IS NOT NULL")
    counts_by_id = aggregate_by_keys(
        combined_df,
        ["delivery_id", "bene_mbi_id"],
        **{
            table: f"count_if(table_number = {table_index})"
            for table_index, table in enumerate(raw_tables)
        },
    )
    table_structs = ", ".join(
        f"""struct(
            '{table}' AS table_name,
            sum({table}) AS row_count,
            count_if(bene_mbi_id IS NOT NULL AND {table} > 0 AND raw_assigned > 0) AS matched_ids,
            count_if(bene_mbi_id IS NOT NULL AND {table} > 0 AND raw_assigned = 0) AS extra_ids,
            count_if(bene_mbi_id IS NOT NULL AND {table} = 0 AND raw_assigned > 0) AS absent_ids)"""
        for table in raw_tables
        if table != "raw_assigned"
    )
    return aggregate_by_keys(
        counts_by_id, ["delivery_id"], tables=f"array({table_structs})"
    ).selectExpr("delivery_id", "inline(tables)")
