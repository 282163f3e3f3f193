"""Catalog delivered files, determine the months they cover, and select the governing file for each month.

These operators work on one row per file. Report tables are read only for their file names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.file_names import FILE_NAME_FIELDS, parse_file_name_fields
from rosterflow.functions.months import month_index
from rosterflow.operators.listings import explode_window_months
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.schemas import CALENDAR_SCHEMA

PLACEMENT_COLUMNS = ["report_year", "period_start_date", "period_end_date", "priority"]
GOVERNING_COLUMNS = [
    "aco_id",
    "enroll_month",
    "performance_year",
    "file_period",
    "t_stamp",
    "file_name",
    "delivery_id",
    "priority",
    "alr_file_type",
]

# A closed performance year is final, so the earliest year takes precedence. Within a year, the latest report does.
_REPORT_ORDER = "performance_year, priority NULLS LAST"
GOVERNING_ORDER = f"{_REPORT_ORDER}, t_stamp DESC, file_name DESC"
_VERSION_ORDER = f"{_REPORT_ORDER}, iteration DESC"

_YEAR_REGEX = r"r'^[1-9]\d{3}\z'"


def count_rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``file_name`` in a report table, including null."""
    return aggregate_by_keys(raw_df, ["file_name"], row_count="count(*)")


def add_file_metadata(file_counts_df: DataFrame) -> DataFrame:
    """Add the metadata parsed from each file name to the per-file row counts."""
    return file_counts_df.selectExpr("file_name", parse_file_name_fields(), "row_count")


def catalog_files(raw_df: DataFrame) -> DataFrame:
    """Return one row per file name in a report table, including null, with its parsed metadata and row count."""
    return add_file_metadata(count_rows_per_file(raw_df))


def join_file_parameters(
    files_df: DataFrame, parameters_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join files to the window and priority of their report. An unparseable year matches nothing."""
    lookup_df = parameters_df.selectExpr(
        "performance_year AS _year",
        "file_period AS _period",
        "file_type AS _kind",
        *PLACEMENT_COLUMNS,
    )
    join_condition = "try_cast(performance_year AS int) = _year AND file_period = _period AND alr_file_type = _kind"
    return files_df.join(lookup_df, F.expr(join_condition), how).drop(
        "_year", "_period", "_kind"
    )


def assign_roster_windows(catalog_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add the window and priority to every roster file, leaving them null if they cannot be determined.

    Benchmark years are fixed for a whole agreement, so benchmarks keep arriving for years that the
    calendar no longer lists. Such a file is flagged as ``derived``: it covers the calendar year in its
    name and gets the lowest precedence (highest ``priority`` value) of any benchmark.
    """
    fallback_priority_df = aggregate_by_keys(
        calendar_df.filter("file_type = 'benchmark'").selectExpr(
            "file_type AS alr_file_type", "priority"
        ),
        ["alr_file_type"],
        _weakest="max(priority)",
    )
    is_derivable = f"""
        alr_file_type <=> 'benchmark' AND report_year IS NULL
        AND performance_year RLIKE {_YEAR_REGEX} AND right(file_period, 4) RLIKE {_YEAR_REGEX}"""
    return (
        join_file_parameters(catalog_df, calendar_df, "left")
        .join(fallback_priority_df, "alr_file_type", "left")
        .selectExpr(
            "*",
            f"IF({is_derivable}, try_cast(right(file_period, 4) AS int), NULL) AS _derived_year",
        )
        .selectExpr(
            "file_name",
            *FILE_NAME_FIELDS,
            "_derived_year IS NOT NULL AS derived",
            "coalesce(_derived_year, report_year) AS report_year",
            "coalesce(make_date(_derived_year, 1, 1), period_start_date) AS period_start_date",
            "coalesce(make_date(_derived_year, 12, 31), period_end_date) AS period_end_date",
            "IF(_derived_year IS NULL, priority, _weakest) AS priority",
        )
    )


def derive_missing_benchmarks(file_windows_df: DataFrame) -> DataFrame:
    """Build calendar rows for delivered benchmarks that are missing from the calendar."""
    key_exprs = [
        "try_cast(performance_year AS int) AS performance_year",
        "file_period",
        "alr_file_type AS file_type",
    ]
    return (
        file_windows_df.filter("derived")
        .selectExpr(*key_exprs, *PLACEMENT_COLUMNS)
        .select(*CALENDAR_SCHEMA)
        .distinct()
    )


def build_file_parameters(
    file_windows_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Union the calendar with the derived benchmark rows, tagging each row with its ``parameter_source``."""
    derived_df = derive_missing_benchmarks(file_windows_df).selectExpr(
        "*", "'derived' AS parameter_source"
    )
    return calendar_df.selectExpr(
        *CALENDAR_SCHEMA, "'seed' AS parameter_source"
    ).unionByName(derived_df)


def filter_candidate_files(file_windows_df: DataFrame) -> DataFrame:
    """Return the files that contribute to history and can govern a month: non-settlement files with a window."""
    return file_windows_df.filter(
        "period_start_date IS NOT NULL AND alr_file_type != 'settlement'"
    ).selectExpr("*", f"{month_index('period_start_date')} AS first_month")


def _rank_files_by_month(file_windows_df: DataFrame) -> DataFrame:
    """Explode each candidate file into twelve monthly rows, ranked within organisation and month.

    A month past the end of a short window is not ``covered``, and ranks after the covered rows.
    """
    rank_expr = f"row_number() OVER (PARTITION BY aco_id, enroll_month ORDER BY covered DESC, {GOVERNING_ORDER})"
    return (
        explode_window_months(
            filter_candidate_files(file_windows_df).repartition("aco_id")
        )
        .selectExpr("*", "enroll_month <= period_end_date AS covered")
        .selectExpr("*", f"{rank_expr} AS precedence")
    )


def month_coverage(file_windows_df: DataFrame) -> DataFrame:
    """Return one row per file and covered month with the file's ``precedence``, where 1 is the governing file."""
    return _rank_files_by_month(file_windows_df).filter("covered")


def governing_files(file_windows_df: DataFrame) -> DataFrame:
    """Return the authoritative enrollment file for each organisation and month."""
    return (
        month_coverage(file_windows_df)
        .filter("precedence = 1")
        .selectExpr(*GOVERNING_COLUMNS)
    )


def rank_files(file_windows_df: DataFrame) -> DataFrame:
    """Return one row per file that contributes to history, with its coverage and precedence encoded as integers.

    * ``first_month``: the index of the window's first month.
    * ``governed_months``: a bitmask of the months that the file governs.
    * ``file_rank``: the file's precedence for a beneficiary, lowest first. It is unique, so it also
      serves as a surrogate key for the long file name in shuffles.
    * ``version_rank``: the same ordering without the file name tiebreaker.
    """
    files_df = aggregate_by_keys(
        _rank_files_by_month(file_windows_df),
        ["file_name", *FILE_NAME_FIELDS, *PLACEMENT_COLUMNS, "first_month"],
        governed_months="bit_or(IF(covered AND precedence = 1, shiftleft(1, month_number - 1), 0))",
    )
    year_offset = "shiftleft(try_cast(performance_year AS bigint), 32)"
    year_window = f"PARTITION BY performance_year ORDER BY {_VERSION_ORDER}"
    return files_df.selectExpr(
        "*",
        f"{year_offset} + row_number() OVER ({year_window}, file_name DESC) AS file_rank",
        f"{year_offset} + rank() OVER ({year_window}) AS version_rank",
    )


def get_settlement_files(files_df: DataFrame) -> DataFrame:
    """Return the settlement files, flagging those with the latest timestamp per organisation and year."""
    is_latest_expr = "t_stamp = max(t_stamp) OVER (PARTITION BY aco_id, performance_year) AS is_latest_delivery"
    return files_df.filter("alr_file_type = 'settlement'").selectExpr(
        "*", is_latest_expr
    )
