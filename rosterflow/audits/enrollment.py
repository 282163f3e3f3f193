"""Audits of assignment history, enrollment and the settlement population against their source reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.audits.findings import label_failures
from rosterflow.functions.months import eligible_mask, month_index
from rosterflow.functions.scores import MONTHLY_SCORE, TYPE_SCORE
from rosterflow.operators.deliveries import join_file_parameters
from rosterflow.operators.enrichment import DELIVERY_KEY
from rosterflow.operators.listings import explode_masked_months, explode_listings
from rosterflow.operators.relational import colocate, aggregate_by_keys, union_all
from rosterflow.schemas import (
    ENROLLMENT_TYPES,
    TURNOVER_REASONS,
    TYPE_SCORES,
    WINDOW_MONTHS,
)


def find_vital_date_errors(enrolled: DataFrame) -> DataFrame:
    """Return enrolled months that have no birth date or fall after the month of death."""
    failure_conditions = {
        "birth_date_missing": "bene_brth_dt IS NULL",
        "enrolled_after_death": "bene_death_dt < enroll_month",
    }
    candidates = enrolled.filter("bene_brth_dt IS NULL OR bene_death_dt IS NOT NULL")
    return label_failures(explode_listings(candidates), failure_conditions).selectExpr(
        "bene_mbi_id",
        "enroll_month",
        "failure",
        "bene_death_dt AS bene_death_date",
        "file_name",
    )


def find_score_errors(enrolled: DataFrame) -> DataFrame:
    """Return enrolled months whose risk score is missing or in the wrong column.

    Quarterly reports provide scores by enrollment type, and benchmarks by month. The findings are advisory:
    a change of enrollment type within a window legitimately populates two type scores.
    """
    type_score_count = (
        f"({' + '.join(f'int({name} IS NOT NULL)' for name in TYPE_SCORES)})"
    )
    is_quarterly = f"alr_file_type = 'quarterly' AND enroll_flag IN {ENROLLMENT_TYPES}"
    is_benchmark = "alr_file_type = 'benchmark'"
    failure_conditions = {
        "type_score_missing": f"{is_quarterly} AND {TYPE_SCORE} IS NULL",
        "other_type_filled": f"{is_quarterly} AND {type_score_count} > int({TYPE_SCORE} IS NOT NULL)",
        "monthly_score_missing": f"{is_benchmark} AND {MONTHLY_SCORE} IS NULL",
        "type_score_in_benchmark": f"{is_benchmark} AND {type_score_count} > 0",
    }
    return label_failures(explode_listings(enrolled), failure_conditions).selectExpr(
        "bene_mbi_id", "enroll_month", "failure", "enroll_flag", "file_name"
    )


def find_turnover_conflicts(enrolled: DataFrame, turnover: DataFrame) -> DataFrame:
    """Return enrolled months for which the same delivery also reports a turnover reason for the beneficiary."""
    reason_total_expr = " + ".join(
        f"coalesce({reason}, 0L)" for reason in TURNOVER_REASONS
    )
    dropped = aggregate_by_keys(
        turnover, DELIVERY_KEY, reason_total=f"max({reason_total_expr})"
    ).filter("reason_total > 0")
    conflicts = explode_listings(enrolled.join(dropped, DELIVERY_KEY))
    return conflicts.selectExpr(
        "bene_mbi_id", "enroll_month", "delivery_id", "reason_total"
    )


def check_provenance(
    enrollment: DataFrame, roster: DataFrame, files: DataFrame
) -> DataFrame:
    """For each governed month, count the governing file's eligible IDs and the enrollment rows from it or other files.

    ``enrollment`` has ``aco_id``, ``enroll_month`` and ``file_name`` for each enrolled month.
    """
    group_keys = ["aco_id", "enroll_month", "file_name"]
    governing_files = files.filter("governed_months != 0")
    eligible = aggregate_by_keys(
        roster.join(governing_files, "file_name"),
        ["file_rank", "bene_mbi_id"],
        months=f"bit_or({eligible_mask()} & governed_months)",
    ).join(governing_files, "file_rank")
    combined_df = union_all(
        [
            explode_masked_months(governing_files, "governed_months").selectExpr(
                *group_keys, "true AS governs"
            ),
            explode_masked_months(eligible).selectExpr(*group_keys, "true AS eligible"),
            enrollment.selectExpr(*group_keys, "true AS enrolled"),
        ]
    )
    counts_by_file = aggregate_by_keys(
        combined_df,
        group_keys,
        governs="count(governs) > 0",
        eligible="count(eligible)",
        enrolled="count(enrolled)",
    )
    counts_by_month = aggregate_by_keys(
        counts_by_file,
        ["aco_id", "enroll_month"],
        file_name="max(IF(governs, file_name, NULL))",
        eligible_ids="sum(eligible)",
        enrolled_rows="sum(IF(governs, enrolled, 0))",
        foreign_rows="sum(IF(governs, 0, enrolled))",
    )
    return counts_by_month.filter("file_name IS NOT NULL").selectExpr(
        "*", "eligible_ids - enrolled_rows AS lost_ids"
    )


def find_cross_aco_overlap(
    per_aco_listings: DataFrame, joint_listings: DataFrame
) -> DataFrame:
    """Return beneficiary months that are claimed by several ACOs or dropped when the ACOs are built together.

    ``per_aco_listings`` comes from building each ACO separately, and ``joint_listings`` from the joint build.
    """
    columns = ["bene_mbi_id", "aco_id", "first_month", "months"]
    combined_df = union_all(
        [
            per_aco_listings.selectExpr(*columns, "false AS kept"),
            joint_listings.selectExpr(*columns, "true AS kept"),
        ]
    )
    # Joint-build months are a subset of per-ACO months, so only IDs with extra per-ACO months need to be exploded.
    surplus_expr = "sum(IF(kept, -1, 1) * bit_count(months)) OVER (PARTITION BY bene_mbi_id) AS surplus"
    partitioned_df = colocate(
        combined_df.filter("bene_mbi_id IS NOT NULL"), "bene_mbi_id"
    )
    candidates = partitioned_df.selectExpr("*", surplus_expr).filter("surplus > 0")
    return aggregate_by_keys(
        explode_masked_months(candidates),
        ["bene_mbi_id", "enroll_month"],
        aco_count="count_if(NOT kept)",
        first_aco_id="min(IF(kept, NULL, aco_id))",
        last_aco_id="max(IF(kept, NULL, aco_id))",
        kept_aco_id="max(IF(kept, aco_id, NULL))",
    ).filter("aco_count > 1 OR kept_aco_id IS NULL")


def find_disallowed_files(files: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return the rows for settlement or unmatched files, which must not appear in history or govern a month."""
    return join_file_parameters(
        files, parameters.filter("file_type != 'settlement'"), "left_anti"
    )


def find_incomplete_history(
    history: DataFrame, disallowed_files: DataFrame
) -> DataFrame:
    """Return (file, ID) pairs that do not have exactly twelve months in the window, or whose file is disallowed."""
    month_offset = f"{month_index('enroll_month')} - {month_index('period_start_date')}"
    with_month_bit = history.selectExpr(
        "*",
        f"CASE WHEN {month_offset} BETWEEN 0 AND {WINDOW_MONTHS - 1} THEN shiftleft(1, {month_offset}) END AS month_bit",
    )
    # Count in-window months with a bitmask, so partial aggregation reduces a valid group to one row before the shuffle.
    month_counts = aggregate_by_keys(
        with_month_bit,
        ["file_name", "bene_mbi_id"],
        row_count="count(*)",
        distinct_months="""
            bit_count(bit_or(coalesce(month_bit, 0))) + count(DISTINCT IF(month_bit IS NULL, enroll_month, NULL))""",
        outside_rows="count_if(enroll_month < period_start_date OR enroll_month > period_end_date)",
    )
    failure_expr = f"""
        CASE WHEN barred THEN 'wrong_file'
             WHEN outside_rows > 0 THEN 'outside_window'
             WHEN distinct_months != {WINDOW_MONTHS} THEN 'missing_months'
             WHEN row_count != {WINDOW_MONTHS} THEN 'repeated_months' END AS failure"""
    return (
        month_counts.join(
            disallowed_files.selectExpr("file_name AS name", "true AS barred"),
            F.expr("file_name <=> name"),
            "left",
        )
        .selectExpr(
            "file_name",
            "bene_mbi_id",
            failure_expr,
            "row_count",
            "distinct_months",
            "outside_rows",
        )
        .filter("failure IS NOT NULL")
    )


def reconcile_settlement_totals(population: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare each settlement delivery's population totals with control totals from its roster file."""
    control_totals = aggregate_by_keys(
        roster,
        ["delivery_id"],
        roster_rows="count(*)",
        beneficiaries="count(DISTINCT bene_mbi_id)",
    )
    metadata_cols = [
        "performance_year",
        "is_latest_delivery",
        "period_start_date",
        "period_end_date",
    ]
    population_totals = aggregate_by_keys(
        aggregate_by_keys(
            population,
            ["delivery_id", *metadata_cols],
            total="count(*)",
            years="sum(bene_psnyrs)",
        ),
        ["delivery_id"],
        **{name: f"max({name})" for name in metadata_cols},
        population_rows="sum(total)",
        person_years="sum(years)",
    )
    year_expr = "try_cast(performance_year AS int)"
    is_full_year = f"period_start_date = make_date({year_expr}, 1, 1) AND period_end_date = make_date({year_expr}, 12, 31)"
    return control_totals.join(population_totals, "delivery_id", "left").selectExpr(
        "delivery_id",
        *metadata_cols,
        "roster_rows",
        "beneficiaries",
        "coalesce(population_rows, 0) AS population_rows",
        "person_years",
        "coalesce(population_rows, 0) - beneficiaries AS surplus_rows",
        f"coalesce({is_full_year}, false) AS window_ok",
    )
