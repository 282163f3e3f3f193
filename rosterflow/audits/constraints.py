"""Generic constraint checks for any table: unique keys, non-null columns and accepted values."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.months import month_index
from rosterflow.operators.relational import digest, aggregate_by_keys, count_by_month
from rosterflow.sources.scratch import checkpoint_lookup_table


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], month_col: str | None = None
) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null is treated like any other key value.

    If a key column holds first-of-month dates, pass it as ``month_col`` to greatly reduce the shuffle size.
    """
    if month_col is None:
        counts = aggregate_by_keys(df, keys, row_count="count(*)")
    else:
        counts = count_by_month(
            {"row_count": df}, [key for key in keys if key != month_col], month_col
        )
    return counts.filter("row_count > 1").selectExpr(*keys, "row_count")


def filter_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], month_col: str
) -> DataFrame:
    """Prefilter a table partitioned by ``month_col`` to all rows with a duplicate key, plus a few false positives.

    No task reads all months of a key in such a table, so only a hash of the other key columns is shuffled,
    with a row count and a month bitmask. If the number of set bits equals the row count, the rows are unique.
    Hash collisions only add false positives.
    """
    hashed_df = df.selectExpr(
        "*", f"{digest(key for key in keys if key != month_col)} AS _hash"
    )
    month_count_expr = f"bit_count(bit_or(shiftleft(1L, pmod(coalesce({month_index(month_col)}, 0), 64))))"
    candidate_hashes = aggregate_by_keys(
        hashed_df, ["_hash"], excess=f"count(*) - {month_count_expr}"
    ).filter("excess > 0")
    return hashed_df.join(
        checkpoint_lookup_table(candidate_hashes.select("_hash")), "_hash", "left_semi"
    ).drop("_hash")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, even if the input is empty."""
    counts = aggregate_by_keys(
        df,
        [],
        row_count="count(*)",
        **{name: f"count_if({name} IS NULL)" for name in columns},
    )
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, {name} AS null_rows)" for name in columns
    )
    return counts.selectExpr(
        "row_count", f"inline(array({column_structs}))"
    ).selectExpr("column_name", "row_count", "null_rows", "null_rows = 0 AS passed")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Collection
) -> DataFrame:
    """Return the values not in ``accepted_values``, as strings, with their ``row_count``. Nulls are ignored."""
    invalid_df = df.filter(~F.col(column).isin(*accepted_values))
    return aggregate_by_keys(invalid_df, [column], row_count="count(*)").selectExpr(
        f"'{column}' AS column_name", f"string({column}) AS bad_value", "row_count"
    )
