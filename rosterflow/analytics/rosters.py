"""Roster comparisons across report versions, quarters, overlapping reporting windows and settlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.months import (
    eligible_mask,
    last_offset,
    month_index,
    month_start,
)
from rosterflow.operators.enrichment import DELIVERY_KEY
from rosterflow.operators.listings import (
    ROSTER_VALUE_COLUMNS,
    explode_window_months,
    explode_masked_months,
    with_enroll_flag,
)
from rosterflow.operators.relational import (
    colocate,
    first_per_key,
    aggregate_by_keys,
    union_all,
)
from rosterflow.schemas import TURNOVER_REASONS, WINDOW_MONTHS

COMPARED_COLUMNS = [name for name in ROSTER_VALUE_COLUMNS if name != "directory_name"]
QUARTER_KEYS = ["aco_id", "performance_year", "file_period"]


def _explode_file_pairs(
    pairs: DataFrame, earlier_col: str, later_col: str
) -> DataFrame:
    """Unpivot each file pair into one row per ``file_name``, so a single scan can read both files."""
    return pairs.selectExpr(
        "*",
        f"stack(2, {earlier_col}, false, {later_col}, true) AS (file_name, is_later)",
    )


def pair_consecutive_versions(catalog: DataFrame) -> DataFrame:
    """Pair each redelivered report (``copy``) with its previous version (``previous_copy``), one row per file."""
    version_window = "OVER (PARTITION BY aco_id, performance_year, file_period, alr_file_type ORDER BY t_stamp, file_name)"
    pairs = catalog.filter("alr_file_type IS NOT NULL").selectExpr(
        "file_name AS copy", f"lag(file_name) {version_window} AS previous_copy"
    )
    return _explode_file_pairs(
        pairs.filter("previous_copy IS NOT NULL"), "previous_copy", "copy"
    )


def diff_report_versions(roster_rows: DataFrame) -> DataFrame:
    """Find the beneficiaries added, removed or changed in each report version.

    ``roster_rows`` are typed roster rows joined to the output of :func:`pair_consecutive_versions`.
    Rows are compared by a 64-bit hash of their typed values, so only narrow rows are shuffled.
    """
    group_keys = ["copy", "bene_mbi_id", "previous_copy"]
    row_hashes = roster_rows.filter("bene_mbi_id IS NOT NULL").selectExpr(
        *group_keys,
        "is_later",
        f"xxhash64(to_json(struct({', '.join(COMPARED_COLUMNS)}))) AS content",
    )
    hash_presence = aggregate_by_keys(
        row_hashes,
        [*group_keys, "content"],
        now="bool_or(is_later)",
        was="bool_or(NOT is_later)",
    )
    change_type_expr = """
        CASE WHEN NOT bool_or(was) THEN 'added' WHEN NOT bool_or(now) THEN 'removed'
             WHEN bool_or(now != was) THEN 'changed' END"""
    changes = aggregate_by_keys(
        hash_presence, group_keys, change=change_type_expr
    ).filter("change IS NOT NULL")
    return changes.toDF("file_name", "bene_mbi_id", "previous_file_name", "change")


def pair_consecutive_quarters(catalog: DataFrame) -> DataFrame:
    """Pair each quarterly roster with that of the preceding quarter in the same year, one row per file.

    Uses the latest version of each roster. The quarter and ``delivery_id`` come from the later roster of the pair.
    """
    quarter_periods_sql = ", ".join(
        f"performance_year || 'Q{quarter}'" for quarter in range(1, 5)
    )
    quarterly_files = catalog.filter(
        f"alr_file_type = 'quarterly' AND file_period IN ({quarter_periods_sql})"
    )
    quarter_window = "OVER (PARTITION BY aco_id, performance_year ORDER BY file_period)"
    pairs = first_per_key(
        quarterly_files, QUARTER_KEYS, "t_stamp DESC, file_name DESC"
    ).selectExpr(
        *QUARTER_KEYS,
        "delivery_id",
        "file_name AS roster",
        f"lag(file_name) {quarter_window} AS previous_roster",
        f"lag(file_period) {quarter_window} AS previous_period",
    )
    consecutive_pairs = pairs.filter(
        "ascii(right(file_period, 1)) = ascii(right(previous_period, 1)) + 1"
    )
    return _explode_file_pairs(consecutive_pairs, "previous_roster", "roster").drop(
        "previous_roster", "roster"
    )


def compute_quarterly_turnover(
    assigned: DataFrame, turnover: DataFrame, quarter_pairs: DataFrame
) -> DataFrame:
    """Count retained, added and dropped beneficiaries, with drop reasons, per :func:`pair_consecutive_quarters` pair."""
    roster_rows = assigned.join(quarter_pairs, "file_name").select(
        *QUARTER_KEYS, "bene_mbi_id", "is_later"
    )
    drop_reasons = turnover.join(quarter_pairs.filter("is_later"), "delivery_id")
    combined = union_all(
        [
            roster_rows,
            drop_reasons.select(*QUARTER_KEYS, "bene_mbi_id", *TURNOVER_REASONS),
        ]
    )
    # Null ids count as absent from both rosters, but are kept so a quarter with only null ids still produces a row.
    beneficiary_flags = aggregate_by_keys(
        combined,
        ["aco_id", "file_period", "bene_mbi_id"],
        now="bene_mbi_id IS NOT NULL AND bool_or(is_later <=> true)",
        was="bene_mbi_id IS NOT NULL AND bool_or(is_later <=> false)",
        **{reason: f"count_if({reason} > 0) > 0" for reason in TURNOVER_REASONS},
    )
    is_dropped = "was AND NOT now"
    return aggregate_by_keys(
        beneficiary_flags,
        ["aco_id", "file_period"],
        retained="count_if(was AND now)",
        added="count_if(now AND NOT was)",
        dropped=f"count_if({is_dropped})",
        **{
            reason: f"count_if({is_dropped} AND {reason})"
            for reason in TURNOVER_REASONS
        },
        unexplained=f"count_if({is_dropped} AND NOT ({' OR '.join(TURNOVER_REASONS)}))",
    )


def find_restated_months(
    versions: DataFrame, enrolled_listings: DataFrame
) -> DataFrame:
    """Find beneficiary months whose enrollment flag differs between reports, along with the published flag."""
    window_keys = ["bene_mbi_id", "first_month"]
    versions = versions.filter("bene_mbi_id IS NOT NULL")
    # Reduce each id to its distinct flag patterns and a file count per reporting window before colocating its rows.
    patterns_and_counts = union_all(
        [
            versions.selectExpr(*window_keys, "enrollflags", "0 AS files"),
            versions.select(*window_keys, "file_rank")
            .distinct()
            .selectExpr(*window_keys, "1 AS files"),
        ]
    )
    # The file count row has null flags and sorts first, so lag() moves the count onto the window's first pattern.
    lagged_count_expr = f"lag(files) OVER (PARTITION BY {', '.join(window_keys)} ORDER BY enrollflags) AS files"
    patterns = (
        colocate(
            aggregate_by_keys(
                patterns_and_counts, [*window_keys, "enrollflags"], files="sum(files)"
            ),
            "bene_mbi_id",
        )
        .selectExpr(*window_keys, "enrollflags", lagged_count_expr)
        .filter("enrollflags IS NOT NULL")
    )
    month_keys = ["bene_mbi_id", "enroll_month"]
    restated_months = aggregate_by_keys(
        aggregate_by_keys(
            with_enroll_flag(explode_window_months(patterns)),
            [*month_keys, "enroll_flag"],
            files="sum(files)",
        ),
        month_keys,
        file_count="sum(files)",
        flag_count="count(enroll_flag)",
        lowest_flag="min(enroll_flag)",
        highest_flag="max(enroll_flag)",
    ).filter("flag_count > 1")
    offset_expr = f"({month_index('enroll_month')} - first_month)"
    covers_month = f"IF({offset_expr} BETWEEN 0 AND {WINDOW_MONTHS - 1}, getbit(months, {offset_expr}) = 1, false)"
    published = enrolled_listings.selectExpr(
        "bene_mbi_id AS listed_id", "first_month", "months", "enrollflags"
    )
    return restated_months.join(
        published, F.expr(f"bene_mbi_id = listed_id AND {covers_month}"), "left"
    ).selectExpr(
        *restated_months.columns, f"enrollflags[{offset_expr}] AS published_flag"
    )


def get_current_deliveries(governing_files: DataFrame) -> DataFrame:
    """Return the delivery that governs each ACO's latest month, given the ranked governing files."""
    latest_files = first_per_key(
        governing_files,
        ["aco_id"],
        f"first_month + {last_offset('governed_months')} DESC",
    )
    return latest_files.select("aco_id", "delivery_id")


def find_assignable_prospects(
    assignable: DataFrame,
    assigned: DataFrame,
    current_deliveries: DataFrame,
    enrolled_by_aco: DataFrame,
) -> DataFrame:
    """Find beneficiaries who are assignable but not assigned in a current delivery, with their last enrolled month."""
    member_keys = ["aco_id", "bene_mbi_id"]
    combined = union_all(
        [assignable, assigned.selectExpr(*DELIVERY_KEY, "true AS assigned")]
    )
    prospects = aggregate_by_keys(
        combined.filter("bene_mbi_id IS NOT NULL").join(
            current_deliveries, "delivery_id"
        ),
        [*member_keys, "delivery_id"],
        voluntary="bool_or(va_selection_only <=> '1')",
        assigned="count(assigned) > 0",
    ).filter("NOT assigned")
    last_month_expr = month_start(f"max(first_month + {last_offset('months')})")
    last_enrolled = aggregate_by_keys(
        enrolled_by_aco, member_keys, last_enrolled_month=last_month_expr
    )
    return prospects.drop("assigned").join(last_enrolled, member_keys, "left")


def compare_settlement_to_enrollment(
    settlement_rows: DataFrame, person_listings: DataFrame, settlement_files: DataFrame
) -> DataFrame:
    """Compare each person's months in a year's final settlement with their enrolled months.

    ``settlement_rows`` are the roster rows of ``settlement_files``, with ``person_id`` resolved.
    """
    aco_year_keys = ["aco_id", "performance_year"]
    enrolled_masks = explode_masked_months(person_listings).selectExpr(
        "aco_id",
        "string(year(enroll_month)) AS performance_year",
        "person_id",
        "0 AS settled",
        "shiftleft(1, month(enroll_month) - 1) AS enrolled",
    )
    combined = enrolled_masks.join(
        settlement_files, aco_year_keys, "left_semi"
    ).unionByName(
        settlement_rows.selectExpr(
            *aco_year_keys,
            "person_id",
            f"{eligible_mask()} AS settled",
            "0 AS enrolled",
        )
    )
    return (
        aggregate_by_keys(
            combined,
            [*aco_year_keys, "person_id"],
            settled="bit_or(settled)",
            enrolled="bit_or(enrolled)",
        )
        .filter("settled != 0 OR enrolled != 0")
        .selectExpr(
            *aco_year_keys,
            "person_id",
            "bit_count(settled) AS settled_months",
            "bit_count(enrolled) AS enrolled_months",
            "bit_count(settled & enrolled) AS common_months",
            """CASE WHEN enrolled = 0 THEN 'settlement_only' WHEN settled = 0 THEN 'enrollment_only'
                    WHEN settled = enrolled THEN 'same' ELSE 'months_differ' END AS status""",
        )
    )
