"""Select the authoritative roster row for each beneficiary and month.

A *listing* is one roster row together with ``first_month``, the start of its file's window, and
``months``, a bitmask of the months it applies to. Overlaps between reports are resolved on these
bitmasks. Rows are exploded into months only afterwards, so overlap resolution shuffles each wide
row once instead of twelve times.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.months import FULL_WINDOW_MASK, eligible_mask, month_start
from rosterflow.functions.packing import NestedTable, fold
from rosterflow.operators.pruning import filter_by_files
from rosterflow.operators.relational import (
    colocate,
    first_per_key,
    left_joins,
    aggregate_by_keys,
    union_all,
)
from rosterflow.schemas import (
    DEMOGRAPHIC_SCORES,
    REPORT_TABLES,
    COLUMN_SERIES,
    TYPE_SCORES,
    WINDOW_MONTHS,
)

# Non-null join key for a beneficiary and delivery, so that rows with a null ID still match their related rows.
LISTED_KEY = ["listed_id", "delivery_id"]

_MONTHS_PER_BITMASK = 48

_ENROLL_MONTH_EXPR = f"{month_start('first_month + month_number - 1')} AS enroll_month"
_ENROLL_FLAG_EXPR = "enrollflags[month_number - 1] AS enroll_flag"

_FREQUENTLY_READ_COLUMNS = (
    "enrollflags",
    "bene_brth_dt",
    "bene_death_dt",
    *TYPE_SCORES,
    "bene_rsk_r_scres",
    *DEMOGRAPHIC_SCORES,
)
_SEPARATELY_HANDLED_COLUMNS = {
    "bene_mbi_id",
    "file_name",
    *_FREQUENTLY_READ_COLUMNS,
    *(name for names in COLUMN_SERIES.values() for name in names),
}
_RARELY_READ_COLUMNS = tuple(
    name
    for name in REPORT_TABLES["raw_assigned"]
    if name not in _SEPARATELY_HANDLED_COLUMNS
)

# All roster value columns, in the tie-break order used when a file contains a duplicate ID.
ROSTER_VALUE_COLUMNS = (*_FREQUENTLY_READ_COLUMNS, *_RARELY_READ_COLUMNS, "hcc_cols")


def roster_columns(value_columns: Collection[str] = ()) -> list[str]:
    """Return the roster columns to stage for a job that reads ``value_columns``.

    The result includes every column that comes earlier in the tie-break order. All jobs therefore resolve
    conflicting rows the same way, while most avoid reading the roster's many trailing columns.
    """
    last_index = max(map(ROSTER_VALUE_COLUMNS.index, value_columns), default=0)
    return ["bene_mbi_id", "file_name", *ROSTER_VALUE_COLUMNS[: last_index + 1]]


def with_listed_id(df: DataFrame) -> DataFrame:
    """Add ``listed_id``, a null-safe join key derived from ``bene_mbi_id``, unless it is already present."""
    if "listed_id" in df.columns:
        return df
    return df.selectExpr("*", "coalesce('=' || bene_mbi_id, '') AS listed_id")


def with_file_columns(df: DataFrame, files: DataFrame) -> DataFrame:
    """Join file metadata to roster rows. Bucketed rows keep their existing ``delivery_id``."""
    return df.join(
        files.drop("delivery_id") if "delivery_id" in df.columns else files, "file_name"
    )


def filter_months(listings: DataFrame, mask: str) -> DataFrame:
    """Restrict each listing to the months in ``mask``, dropping listings that have none left."""
    return listings.withColumn("months", F.expr(f"months & {mask}")).filter(
        "months != 0"
    )


def resolve_month_overlaps(
    listings: DataFrame, keys: Sequence[str], order_by: str, claim_mask: str
) -> DataFrame:
    """Remove from each listing the months in the ``claim_mask`` of any preceding listing with the same key.

    The masks accumulate in a running bitwise OR. A 64-bit word fits the windows that start within four
    years, so time is split into four-year buckets twice, offset by two years: overlapping windows share a
    bucket in at least one split. The caller must first reduce the listings to a bounded number per key and window.
    """
    overlap_exprs = []
    for bucket_shift in (0, _MONTHS_PER_BITMASK // 2):
        time_bucket = f"(first_month + {bucket_shift}) div {_MONTHS_PER_BITMASK}"
        bit_offset = f"(first_month + {bucket_shift}) % {_MONTHS_PER_BITMASK}"
        preceding_mask = f"""
            bit_or(shiftleft(bigint({claim_mask}), {bit_offset})) OVER (
                PARTITION BY {", ".join(keys)}, {time_bucket} ORDER BY {order_by}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        overlap_exprs.append(f"shiftright(coalesce({preceding_mask}, 0), {bit_offset})")
    with_overlaps = colocate(listings, *keys).selectExpr(
        "*", f"int(({' | '.join(overlap_exprs)}) & {FULL_WINDOW_MASK}) AS _lost"
    )
    return filter_months(with_overlaps, "~_lost").drop("_lost")


def _pack_roster_values(roster: DataFrame, *keys: str) -> DataFrame:
    struct_fields = ", ".join(
        name for name in ROSTER_VALUE_COLUMNS if name in roster.columns
    )
    return roster.selectExpr(
        *keys, "bene_mbi_id", "file_name", f"struct({struct_fields}) AS _values"
    )


def _join_file_by_rank(listings: DataFrame, files: DataFrame) -> DataFrame:
    unpacked = listings.selectExpr("bene_mbi_id", "file_rank", "months", "_values.*")
    return unpacked.join(files, "file_rank").drop("governed_months")


def governed_listings(
    roster: DataFrame, files: DataFrame, roster_ids: DataFrame | None = None
) -> DataFrame:
    """Return listings for each ID's top-ranked row per month, limited to the months that row's file governs.

    Ranking spans organisations, and there is no fallback to a lower-ranked row: if the top row's file does
    not govern a month, that month is dropped for the beneficiary. Null IDs are treated as a single ID.

    ``roster`` contains :func:`roster_columns`; ``files`` comes from ``deliveries.rank_files``. If ``roster_ids``
    provides the ID and file name of every row, ``roster`` only needs to contain the governing files.
    """
    file_ranks = files.selectExpr(
        "file_name", "file_rank", "first_month", "governed_months AS months"
    )
    # A file that governs no months can still outrank others, but only its IDs are needed for that.
    governing_rows = _pack_roster_values(
        filter_by_files(roster, files.filter("governed_months != 0"))
    )
    all_ids = (roster if roster_ids is None else roster_ids).select(
        "bene_mbi_id", "file_name"
    )
    candidates = (
        union_all([governing_rows, all_ids])
        .join(file_ranks, "file_name")
        .filter("months = 0 OR _values IS NOT NULL")
    )
    best_per_window = first_per_key(
        candidates, ["bene_mbi_id", "first_month"], "file_rank, _values DESC"
    )
    return _join_file_by_rank(
        resolve_month_overlaps(
            best_per_window, ["bene_mbi_id"], "file_rank", str(FULL_WINDOW_MASK)
        ),
        files,
    )


def _compute_governed_months(roster_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the governed ``months`` bitmask for each ``listed_id`` and ``file_rank``."""
    file_ranks = files.selectExpr(
        "file_name", "file_rank", "first_month", "governed_months AS months"
    )
    candidates = (
        with_listed_id(roster_ids)
        .join(file_ranks, "file_name")
        .select("listed_id", *file_ranks.columns[1:])
    )
    best_per_window = first_per_key(
        candidates, ["listed_id", "first_month"], "file_rank"
    )
    return resolve_month_overlaps(
        best_per_window, ["listed_id"], "file_rank", str(FULL_WINDOW_MASK)
    ).drop("first_month")


def wide_governed_listings(
    roster: DataFrame, files: DataFrame, roster_ids: DataFrame, *details: DataFrame
) -> DataFrame:
    """Return the same listings as :func:`governed_listings` for a wide roster, with ``details`` joined.

    Overlaps are resolved on IDs and file ranks alone. The value columns are shuffled once, to join that result
    and the ``details``, which must have at most one row per ``bene_mbi_id`` and ``delivery_id``.
    """
    join_keys = ["listed_id", "file_rank"]
    governing_files = files.filter("governed_months != 0")
    governed_months = _compute_governed_months(roster_ids, files)

    def with_join_keys(df: DataFrame, join_column: str) -> DataFrame:
        return (
            with_listed_id(df)
            .join(governing_files.select(join_column, "file_rank"), join_column)
            .drop(join_column)
        )

    deduplicated = first_per_key(
        with_join_keys(
            _pack_roster_values(filter_by_files(roster, governing_files)), "file_name"
        ),
        join_keys,
        "_values DESC",
    )
    keyed_details = (
        with_join_keys(df.filter("bene_mbi_id IS NOT NULL"), "delivery_id").drop(
            "bene_mbi_id"
        )
        for df in details
    )
    listings = left_joins(
        deduplicated.join(governed_months, join_keys), keyed_details, join_keys
    ).selectExpr("* EXCEPT (listed_id, _values)", "_values.*")
    return listings.join(files, "file_rank").drop("governed_months")


def bucketed_governed_listings(
    roster: DataFrame, files: DataFrame, roster_ids: DataFrame, *details: DataFrame
) -> DataFrame:
    """Like :func:`wide_governed_listings`, for a roster bucketed by ``LISTED_KEY``. Its values are not shuffled."""
    governing_files = files.filter("governed_months != 0")
    governed_months = _compute_governed_months(roster_ids, files).join(
        governing_files.select("file_rank", "delivery_id", "file_name"), "file_rank"
    )
    # A delivery nearly always has one roster file, but a renamed copy has the same delivery ID.
    months_by_file = aggregate_by_keys(
        governed_months,
        LISTED_KEY,
        held="map_from_entries(collect_list(struct(file_name, months)))",
    )
    governing_rows = _pack_roster_values(
        filter_by_files(roster, governing_files), *LISTED_KEY
    )
    deduplicated = first_per_key(
        governing_rows, [*LISTED_KEY, "file_name"], "_values DESC"
    )
    keyed_details = (
        with_listed_id(df.filter("bene_mbi_id IS NOT NULL")).drop("bene_mbi_id")
        for df in details
    )
    joined = left_joins(
        deduplicated.join(months_by_file, LISTED_KEY), keyed_details, LISTED_KEY
    )
    listings = joined.selectExpr(
        "* EXCEPT (listed_id, held, _values)", "held[file_name] AS months", "_values.*"
    )
    return with_file_columns(listings.filter("months IS NOT NULL"), files).drop(
        "governed_months"
    )


def governed_listings_by_aco(roster: DataFrame, files: DataFrame) -> DataFrame:
    """Return the listings of every governing file, as if each organisation had been loaded separately."""
    file_ranks = files.selectExpr("file_name", "file_rank", "governed_months AS months")
    governing_rows = _pack_roster_values(
        filter_by_files(roster, file_ranks.filter("months != 0"))
    ).join(file_ranks, "file_name")
    return _join_file_by_rank(
        first_per_key(governing_rows, ["bene_mbi_id", "file_rank"], "_values DESC"),
        files,
    )


def enrolled(listings: DataFrame) -> DataFrame:
    """Restrict listings to months with a flag above 0. Only the flag ends enrollment, not a date of death."""
    return filter_months(listings, eligible_mask())


def explode_in_month_order(listings: DataFrame, *order_by: str) -> DataFrame:
    """Like :func:`explode_month_numbers`, but each task emits its rows month by month, sorted by ``order_by``.

    Only the listings are sorted. A Cartesian product buffers its right side, spilling to disk if needed, and scans it
    once per row of its left side, here the months of the year. The one-row explode stops Spark from removing the sort.
    """
    calendar_months = listings.sparkSession.range(
        WINDOW_MONTHS, numPartitions=1
    ).selectExpr("int(id) AS _month")
    sorted_listings = listings.sortWithinPartitions("first_month", *order_by)
    right = sorted_listings.selectExpr(
        "*", "explode(array(first_month)) AS _start"
    ).hint("shuffle_replicate_nl")
    month_number_expr = (
        f"int(pmod(_month - _start, {WINDOW_MONTHS})) + 1 AS month_number"
    )
    return calendar_months.crossJoin(right).selectExpr(
        "* EXCEPT (_month, _start)", month_number_expr
    )


def explode_month_numbers(df: DataFrame) -> DataFrame:
    """Explode each row into twelve, one per ``month_number`` in the window, unless that column already exists."""
    if "month_number" in df.columns:
        return df
    return df.selectExpr("*", f"explode(sequence(1, {WINDOW_MONTHS})) AS month_number")


def explode_window_months(df: DataFrame) -> DataFrame:
    """Explode to one row per window month, adding the month's first day as ``enroll_month``."""
    return explode_month_numbers(df).selectExpr("*", _ENROLL_MONTH_EXPR)


def explode_masked_months(df: DataFrame, mask: str = "months") -> DataFrame:
    """Explode to one row per month set in ``mask``."""
    return explode_window_months(df).filter(f"getbit({mask}, month_number - 1) = 1")


def with_enroll_flag(monthly_rows: DataFrame) -> DataFrame:
    """Replace the array of twelve flags with that month's ``enroll_flag``, even if it is zero or null."""
    return monthly_rows.selectExpr("*", _ENROLL_FLAG_EXPR).drop("enrollflags")


def explode_listings(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per month in its bitmask, with that month's enrollment flag."""
    return with_enroll_flag(explode_masked_months(listings))


def build_folded_months(
    listings: DataFrame, columns: Sequence[str], *monthly_exprs: str
) -> NestedTable:
    """Nest the flat ``columns`` of :func:`explode_listings`, plus any ``monthly_exprs``, as one row per listing."""
    month_numbers_expr = f"filter(sequence(1, {WINDOW_MONTHS}), month_number -> getbit(months, month_number - 1) = 1)"
    struct_fields = ", ".join(
        [
            "month_number AS month_number",
            _ENROLL_MONTH_EXPR,
            _ENROLL_FLAG_EXPR,
            *monthly_exprs,
        ]
    )
    return fold(
        listings,
        f"transform({month_numbers_expr}, month_number -> struct({struct_fields}))",
        columns,
    )
