"""Build the history tables: every reported version of each beneficiary month, and the governing version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterflow.functions.months import FULL_WINDOW_MASK
from rosterflow.functions.packing import NestedTable, flatten
from rosterflow.operators.deliveries import PLACEMENT_COLUMNS
from rosterflow.operators.enrichment import (
    DETAIL_COLUMNS,
    SUPPLEMENT_COLUMNS,
    by_listed_key,
)
from rosterflow.operators.hot_keys import HotKey, left_joins_with_row_number
from rosterflow.operators.listings import (
    LISTED_KEY,
    ROSTER_VALUE_COLUMNS,
    build_folded_months,
    explode_month_numbers,
    explode_listings,
    with_file_columns,
    with_listed_id,
)
from rosterflow.operators.relational import colocate, aggregate_by_keys, union_all
from rosterflow.operators.staging import staged_columns
from rosterflow.schemas import ENROLL_FLAGS, TURNOVER_REASONS, WINDOW_MONTHS

HISTORY_COLUMNS = [
    "row_number",
    "enroll_month",
    "month_number",
    "enroll_flag",
    *(
        name
        for name in staged_columns("raw_assigned")
        if name not in (*ENROLL_FLAGS, "alr_file_type")
    ),
    *PLACEMENT_COLUMNS,
    "alr_file_type",
    *DETAIL_COLUMNS,
    *TURNOVER_REASONS,
]
GOVERNED_COLUMNS = [
    name for name in HISTORY_COLUMNS if name not in ("delivery_id", *TURNOVER_REASONS)
]

_PRECEDENCE_ROW_NUMBER = "int(ahead[month_number - 1] + place) AS row_number"
_FIRST_ROW_NUMBER = "1 AS row_number"


def _count_preceding_rows(
    listed: DataFrame, supplements: Sequence[DataFrame], files: DataFrame
) -> DataFrame:
    """For each ID, file and window month, count the ID's rows that come from higher-precedence files."""
    group_keys = ["listed_id", "file_rank"]
    delivery_ranks = files.select("delivery_id", "file_rank")
    sides = [listed, *(df.join(delivery_ranks, "delivery_id") for df in supplements)]
    unioned = union_all(
        df.selectExpr(*group_keys, f"{side} AS side") for side, df in enumerate(sides)
    )
    join_size_expr = " * ".join(
        f"greatest(count_if(side = {side}), {min(side, 1)})"
        for side in range(len(sides))
    )
    group_sizes = colocate(
        aggregate_by_keys(unioned, group_keys, size=join_size_expr).filter("size > 0"),
        "listed_id",
    )

    monthly_counts = explode_month_numbers(
        group_sizes.join(files.select("file_rank", "first_month"), "file_rank")
    ).selectExpr(
        "*",
        """sum(size) OVER (
               PARTITION BY listed_id, first_month + month_number ORDER BY file_rank
               ROWS UNBOUNDED PRECEDING) - size AS ahead""",
    )
    pivot_exprs = ", ".join(
        f"max(IF(month_number = {n}, ahead, 0))" for n in range(1, WINDOW_MONTHS + 1)
    )
    return aggregate_by_keys(monthly_counts, group_keys, ahead=f"array({pivot_exprs})")


def rank_roster_versions(
    roster: DataFrame,
    files: DataFrame,
    supplements: Sequence[DataFrame],
    care: DataFrame,
    turnover_reasons: DataFrame,
    hot_keys: Sequence[HotKey],
) -> DataFrame:
    """Enrich roster rows and add the ``place`` and ``ahead`` columns that determine their precedence.

    ``place`` is the row number within the ID and file; ``ahead`` counts, per month, the ID's rows in preceding files.

    A plain ``row_number`` would sort twelve wide copies of every row and send all rows of a hot ID to one task. Here
    the cross-file window runs on row counts only, and the wide rows are shuffled once, for the enrichment join. Ties
    are broken by column values, so the first row is the one that enrollment selects, however many rows tie.
    """
    listed = with_file_columns(
        with_listed_id(roster), files.select("file_name", "delivery_id", "file_rank")
    )
    supplements = [*map(by_listed_key, supplements)]
    year_keys = ["listed_id", "performance_year"]
    preceding_counts = (
        _count_preceding_rows(listed, supplements, files)
        .join(files.select("file_rank", "delivery_id", "performance_year"), "file_rank")
        .join(
            with_listed_id(turnover_reasons).select(*year_keys, *TURNOVER_REASONS),
            year_keys,
            "left",
        )
    )
    # A delivery nearly always has one roster file, but a renamed copy has the same delivery ID.
    map_entry_expr = f"struct(file_rank, struct(ahead, {', '.join(TURNOVER_REASONS)}))"
    by_file = aggregate_by_keys(
        colocate(preceding_counts, *LISTED_KEY),
        LISTED_KEY,
        by_file=f"map_from_entries(collect_list({map_entry_expr}))",
    )

    sides = [listed.drop("file_name"), *supplements, by_listed_key(care), by_file]
    numbered = left_joins_with_row_number(
        sides,
        LISTED_KEY,
        hot_keys,
        "file_rank",
        [*ROSTER_VALUE_COLUMNS, *SUPPLEMENT_COLUMNS],
    )
    with_file_entry = numbered.selectExpr(
        "* EXCEPT (listed_id, delivery_id, by_file)", "by_file[file_rank] AS own"
    )
    return with_file_entry.selectExpr(
        "* EXCEPT (own)", "own.*", f"{FULL_WINDOW_MASK} AS months"
    ).join(files, "file_rank")


def history_table(versions: DataFrame) -> DataFrame:
    """Explode each ranked version into twelve flat rows, numbered by precedence within ID and month."""
    return flatten(
        explode_listings(versions).selectExpr("*", _PRECEDENCE_ROW_NUMBER),
        HISTORY_COLUMNS,
    )


def folded_history(versions: DataFrame) -> NestedTable:
    """Build :func:`history_table` in nested form, for the writer to explode."""
    return build_folded_months(versions, HISTORY_COLUMNS, _PRECEDENCE_ROW_NUMBER)


def governed_table(listings: DataFrame) -> DataFrame:
    """Explode enriched governed listings into one flat row per beneficiary and governed month."""
    return flatten(
        explode_listings(listings).selectExpr("*", _FIRST_ROW_NUMBER), GOVERNED_COLUMNS
    )


def folded_governed(listings: DataFrame) -> NestedTable:
    """Build :func:`governed_table` in nested form, for the writer to explode."""
    return build_folded_months(listings, GOVERNED_COLUMNS, _FIRST_ROW_NUMBER)
