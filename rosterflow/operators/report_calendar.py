"""The report calendar: the twelve-month window and priority of each report in a performance year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schemas import CALENDAR_SCHEMA, WINDOW_MONTHS

CALENDAR_KEY = ["performance_year", "file_period", "file_type"]

# The nine reports of a performance year: file type, period format, years back to the report year,
# window start as a month offset from January of the report year, and priority (lower takes precedence).
_STANDARD_REPORTS = (
    ("benchmark", "Y%d", 3, 0, 1),
    ("benchmark", "Y%d", 2, 0, 1),
    ("benchmark", "Y%d", 1, 0, 1),
    ("initial", "Y%d", 0, -15, 6),
    ("quarterly", "%dQ1", 0, -9, 5),
    ("quarterly", "%dQ2", 0, -6, 4),
    ("quarterly", "%dQ3", 0, -3, 3),
    ("quarterly", "%dQ4", 0, 0, 2),
    ("settlement", "Y%d", 0, 0, None),
)


def _build_standard_reports(years: DataFrame) -> DataFrame:
    report_structs = ", ".join(
        f"struct('{file_type}', '{period_format}', {years_back}, {month_offset}, int({priority or 'NULL'}))"
        for file_type, period_format, years_back, month_offset, priority in _STANDARD_REPORTS
    )
    return (
        years.selectExpr(
            "*",
            f"inline(array({report_structs})) AS (file_type, period_format, years_back, shift, priority)",
        )
        .selectExpr("*", "performance_year - years_back AS report_year")
        .selectExpr(
            "*", "add_months(make_date(report_year, 1, 1), shift) AS period_start_date"
        )
        .selectExpr(
            "*",
            "format_string(period_format, report_year) AS file_period",
            f"date_sub(add_months(period_start_date, {WINDOW_MONTHS}), 1) AS period_end_date",
        )
        .select(*CALENDAR_SCHEMA)
    )


def standard_calendar(
    spark: SparkSession, first_year: int = 2016, last_year: int = 2026
) -> DataFrame:
    """Build the standard calendar for an inclusive range of performance years."""
    return _build_standard_reports(
        spark.range(first_year, last_year + 1).selectExpr("int(id) AS performance_year")
    )


def calendar_for_years_in_use(catalog: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the standard rows for each year in ``catalog`` or ``calendar``, with a ``status`` comparing the latter."""
    years = (
        catalog.selectExpr("try_cast(performance_year AS int) AS performance_year")
        .union(calendar.select("performance_year"))
        .filter("performance_year BETWEEN 2000 AND 2099")
        .distinct()
    )
    values = F.struct(*(name for name in CALENDAR_SCHEMA if name not in CALENDAR_KEY))
    actual_values = F.col("shipped")
    status = (
        F.when(actual_values.isNull(), "missing")
        .when(actual_values == values, "same")
        .otherwise("differs")
    )
    return (
        _build_standard_reports(years)
        .join(
            calendar.select(*CALENDAR_KEY, values.alias("shipped")),
            CALENDAR_KEY,
            "left",
        )
        .select(*CALENDAR_SCHEMA, status.alias("status"))
    )
