"""Point-in-time enrollment history, tracking changes as reports arrive and supersede one another."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.deliveries import month_coverage
from rosterflow.operators.listings import explode_window_months, with_enroll_flag
from rosterflow.operators.relational import colocate, first_per_key, aggregate_by_keys
from rosterflow.schemas import WINDOW_MONTHS
from rosterflow.sources.scratch import checkpoint_lookup_table

# The arrival date comes from the folder name, e.g. inbox/2030-02-14. Rows without one are treated as always known.
_FOLDER_DATE_EXPR = (
    r"regexp_extract(directory_name, r'^[^/]*/((?!0000)\d{4}-\d\d-\d\d)(/|\z)', 1)"
)
_ARRIVAL_DATE_EXPR = (
    f"coalesce(try_cast({_FOLDER_DATE_EXPR} AS date), DATE '1970-01-01')"
)


def _superseded_date_sql(date_column: str, partition_by: str, order_by: str) -> str:
    """Return SQL for the earliest date of any higher-ranked row in the window partition, or null if there is none."""
    return f"min({date_column}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def compute_validity_intervals(
    roster: DataFrame, placed_files: DataFrame, ranked_files: DataFrame
) -> DataFrame:
    """Return each id's enrolled months with their validity interval ``[known_from, known_to)``.

    No daily snapshots are built. Precedence is fixed, so a file governs a month from its arrival until a
    higher-precedence file arrives, and a row is current for its id from its arrival until a higher-ranked row arrives.
    The validity interval is the intersection of the two. Duplicate rows for an id within a file are resolved by
    earliest arrival, then by greatest flag.
    """
    arrivals = roster.selectExpr(
        "bene_mbi_id", "file_name", "enrollflags", f"{_ARRIVAL_DATE_EXPR} AS landed"
    )
    folders = roster.select("file_name", "directory_name").distinct()
    first_arrival_dates = aggregate_by_keys(
        folders, ["file_name"], came=f"min({_ARRIVAL_DATE_EXPR})"
    )
    governing_intervals = (
        month_coverage(placed_files.join(first_arrival_dates, "file_name"))
        .selectExpr(
            "*",
            f"{_superseded_date_sql('came', 'aco_id, enroll_month', 'precedence')} AS displaced",
        )
        .filter("displaced IS NULL OR came < displaced")
        .select("file_name", "enroll_month", "displaced")
    )

    listing_key = ["bene_mbi_id", "file_rank"]
    max_flags_sql = ", ".join(f"max(enrollflags[{n}])" for n in range(WINDOW_MONTHS))
    daily_flags = aggregate_by_keys(
        arrivals.join(ranked_files, "file_name"),
        [*listing_key, "landed"],
        enrollflags=f"array({max_flags_sql})",
    )
    deduplicated = first_per_key(
        colocate(daily_flags, "bene_mbi_id"), listing_key, "landed"
    ).join(ranked_files, "file_rank")
    return (
        with_enroll_flag(explode_window_months(deduplicated))
        .selectExpr(
            "*",
            f"{_superseded_date_sql('landed', 'bene_mbi_id, enroll_month', 'file_rank')} AS outranked",
        )
        .join(
            checkpoint_lookup_table(governing_intervals), ["file_name", "enroll_month"]
        )
        .withColumns(
            {
                "known_from": F.col("landed"),
                "known_to": F.least("outranked", "displaced"),
            }
        )
        .filter("enroll_flag > 0 AND (known_to IS NULL OR known_from < known_to)")
        .select(
            "bene_mbi_id",
            "enroll_month",
            "known_from",
            "known_to",
            "enroll_flag",
            "file_name",
        )
    )


def as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the enrolled ids and months as they were known on the given date."""
    is_in_effect = (F.col("known_from") <= as_of_date) & (
        F.col("known_to").isNull() | (F.col("known_to") > as_of_date)
    )
    return versions.filter(is_in_effect).drop("known_from", "known_to")
