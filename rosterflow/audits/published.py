"""Audit stored tables to detect rows that were lost or corrupted after publishing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.file_names import name_field
from rosterflow.functions.months import month_index
from rosterflow.operators.enrollment import PUBLISHED_NAMES
from rosterflow.operators.pruning import filter_by_files
from rosterflow.operators.relational import (
    digest,
    first_per_key,
    aggregate_by_keys,
    union_all,
)
from rosterflow.plans.merged import MergedSource
from rosterflow.plans.output import Output
from rosterflow.plans.reports import Reports
from rosterflow.schemas import MONTHLY_SCORES, WINDOW_MONTHS
from rosterflow.sources.inputs import Input, resolve_source
from rosterflow.sources.scratch import checkpoint_lookup_table, write_scratch_table

# Hash people into a fixed number of buckets to bound the broadcast size, however many of them have mismatches.
_NUM_BUCKETS = 1 << 22


class PublishedReports(Reports):
    """An output's source reports, with enrollment read from the published table instead of recomputed."""

    def __init__(self, spark: SparkSession, source: Input, output: Output):
        super().__init__(spark, MergedSource(output, resolve_source(spark, source)))

    def enrolled(self, *value_cols: str) -> DataFrame:
        """Return each stored row as a one-month listing. A month outside its file's window starts a new window."""
        stored_df = self.source.output.table("enrollment").read()
        file_ranks_df = self.files.selectExpr(
            "file_name", "first_month AS window_start", "file_rank", "version_rank"
        )
        month = month_index("enrollment_start_date")
        renamed_df = stored_df.withColumnsRenamed(
            {new: old for old, new in PUBLISHED_NAMES.items()}
        )
        return renamed_df.join(file_ranks_df, "file_name", "left").selectExpr(
            "* EXCEPT (enroll_flag)",
            *map(name_field, ["aco_id", "delivery_id", "alr_file_type"]),
            f"array_repeat(enroll_flag, {WINDOW_MONTHS}) AS enrollflags",
            f"array({', '.join(MONTHLY_SCORES)}) AS bene_rsk_r_scres",
            f"IF({month} - window_start BETWEEN 0 AND {WINDOW_MONTHS - 1}, window_start, {month}) AS first_month",
            f"shiftleft(1, {month} - first_month) AS months",
        )


def _make_mismatched_files_filter(
    totals_df: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps rows from files whose totals differ. Null file names are treated as one file."""
    files_df = totals_df.filter("stored != expected OR drift != 0").select("file_name")
    if files_df.filter("file_name IS NULL").isEmpty():
        return lambda df: filter_by_files(df, files_df)
    return lambda df: filter_by_files(df, files_df).union(
        df.filter("file_name IS NULL")
    )


def compare_rows(
    stored_df: DataFrame, expected_df: DataFrame, person_col: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reconcile two versions of a table, returning a summary per ``file_name`` and the missing or surplus rows.

    Rows are matched by file and a 64-bit hash of their values. Files with the same row count and hash sum on both
    sides are skipped. For the remaining files, the hashes are shuffled; full rows are shuffled only for the
    ``person_col`` hash buckets that contain a mismatch. ``row_number`` is excluded because adding or removing one row
    would change it in many others.
    """
    columns = [name for name in expected_df.columns if name != "row_number"]
    dfs_by_finding = {"surplus": stored_df, "missing": expected_df}
    if "file_name" not in columns:
        dfs_by_finding = {
            finding: df.selectExpr("*", "string(NULL) AS file_name")
            for finding, df in dfs_by_finding.items()
        }
    bucket_expr = (
        f"pmod(xxhash64(file_name, {person_col or 'NULL'}), {_NUM_BUCKETS}) AS slot"
    )
    select_exprs = [
        *dict.fromkeys([*columns, "file_name"]),
        f"{digest(columns)} AS digest",
        bucket_expr,
    ]

    def union_sides(
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        return union_all(
            row_filter(df).selectExpr(*select_exprs, f"'{name}' AS finding")
            for name, df in dfs_by_finding.items()
        )

    count_exprs = {
        "stored": "count_if(finding = 'surplus')",
        "expected": "count_if(finding = 'missing')",
    }
    checksum_diff = "sum(IF(finding = 'surplus', 1, -1) * CAST(digest AS decimal(20)))"
    totals_df = write_scratch_table(
        aggregate_by_keys(
            union_sides(), ["file_name"], **count_exprs, drift=checksum_diff
        )
    )
    combined_df = union_sides(_make_mismatched_files_filter(totals_df)).selectExpr(
        "*", "struct(file_name, digest) AS key"
    )
    unmatched_df = write_scratch_table(
        aggregate_by_keys(combined_df, ["key", "slot"], **count_exprs)
        .filter("stored != expected")
        .selectExpr("key", "slot", "stored - expected AS excess")
    )
    summary_df = aggregate_by_keys(
        union_all(
            [
                totals_df.selectExpr("*", "0L AS excess"),
                unmatched_df.select("key.file_name", "excess"),
            ]
        ),
        ["file_name"],
        stored_rows="sum(stored)",
        expected_rows="sum(expected)",
        missing_rows="sum(greatest(-excess, 0))",
        surplus_rows="sum(greatest(excess, 0))",
        passed="bool_and(excess = 0)",
    )
    candidates_df = combined_df.join(
        checkpoint_lookup_table(unmatched_df.select("slot").distinct()),
        "slot",
        "left_semi",
    )
    findings_df = unmatched_df.selectExpr(
        "key",
        "IF(excess > 0, 'surplus', 'missing') AS finding",
        "abs(excess) AS copies",
    )
    diff_df = first_per_key(
        candidates_df.drop("finding").join(findings_df.hint("merge"), "key"),
        ["key"],
        "copies",
    )
    return summary_df, diff_df.selectExpr("finding", *columns, "copies")


def check_control_totals(
    population_df: DataFrame,
    enrollment_df: DataFrame,
    settlement_totals_df: DataFrame,
    month_sources_df: DataFrame,
) -> DataFrame:
    """Validate the settlement population and enrollment against the caller's control totals.

    ``settlement_totals_df`` has ``delivery_id``, ``row_count`` and ``is_latest_delivery``. ``month_sources_df`` has
    ``aco_id``, ``enroll_month`` and ``delivery_id``.
    """

    def select_check_values(
        df: DataFrame,
        check_name: str,
        subject_col: str,
        value_col: str,
        month_expr: str = "NULL",
    ) -> DataFrame:
        key_expr = f"struct('{check_name}' AS check_name, string({subject_col}) AS subject, date({month_expr}) AS enroll_month) AS key"
        return df.selectExpr(key_expr, f"string({value_col}) AS value").distinct()

    def union_checks(
        value_alias: str,
        row_counts_df: DataFrame,
        latest_flags_df: DataFrame,
        months_df: DataFrame,
    ) -> DataFrame:
        check_dfs = [
            select_check_values(
                row_counts_df, "settlement_rows", "delivery_id", "row_count"
            ),
            select_check_values(
                latest_flags_df,
                "settlement_latest",
                "delivery_id",
                "is_latest_delivery",
            ),
            select_check_values(
                months_df, "month_source", "aco_id", "delivery_id", "enroll_month"
            ),
        ]
        return union_all(check_dfs).withColumnRenamed("value", value_alias)

    file_months_df = enrollment_df.selectExpr(
        "file_name", "enrollment_start_date AS enroll_month"
    ).distinct()
    delivery_months_df = file_months_df.selectExpr(
        "enroll_month", name_field("aco_id"), name_field("delivery_id")
    )
    actual_df = union_checks(
        "found",
        aggregate_by_keys(population_df, ["delivery_id"], row_count="count(*)"),
        population_df,
        delivery_months_df,
    )
    status_expr = """
        CASE WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'
             WHEN found = expected THEN 'pass' ELSE 'differs' END AS status"""
    expected_df = union_checks(
        "expected", settlement_totals_df, settlement_totals_df, month_sources_df
    )
    return expected_df.join(actual_df, "key", "full").selectExpr(
        "key.*", "expected", "found", status_expr
    )
