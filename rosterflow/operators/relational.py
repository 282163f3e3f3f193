"""General-purpose relational operators that tolerate key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import shuffle_partitions

# Above 100 columns Spark materializes every scanned row, and its generated code is slow to compile well before that.
_COLUMNS_PER_SCAN = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def split_column_groups(columns: Sequence[str]) -> list[Sequence[str]]:
    """Split a wide Parquet table's columns into one or more groups, which are faster to aggregate in separate scans."""
    return [*batched(columns, _COLUMNS_PER_SCAN)] or [()]


def left_joins(
    df: DataFrame, others: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to several DataFrames on the same keys."""
    return reduce(
        lambda joined, other: joined.join(other, list(keys), "left"), others, df
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by the SQL ``order_by`` clause. Null is treated as a regular key.

    Spark applies the limit both before and after the shuffle, so a hot key sends at most ``limit``
    rows from each input partition.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return (
        df.selectExpr("*", row_number_expr).filter(f"_place <= {limit}").drop("_place")
    )


def colocate(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that later steps whose keys include them can reuse the shuffle.

    Use it only on data already reduced to a bounded number of rows per key. The partition count is
    fixed because rows fan out downstream; adaptive query execution would size the tasks by their input.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with very few splits across all cores before expensive per-row work. Others are unchanged.

    Partitioning by ``keys`` avoids the sort that Spark needs to make round-robin partitioning deterministic.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    return df.repartition(num_cores, *keys) if num_splits <= num_cores // 4 else df


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    renamed = keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns))
    return df.join(
        renamed,
        F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in keys_df.columns)),
        how,
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys_df`` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_anti")


def digest(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of ``columns``. Unlike a plain hash, it is sensitive to which columns are null."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def checksum(columns: Iterable[str]) -> str:
    """Return a SQL aggregate for a checksum that ignores row order but is sensitive to duplicates."""
    return f"coalesce(sum(CAST({digest(columns)} AS decimal(28))), 0)"


def count_by_month(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    month_column: str = "enroll_month",
) -> DataFrame:
    """Count each side's rows per key and month. Each count column is named after its side.

    ``month_column`` holds the first day of each month. Counts are shuffled as twelve counters per key and
    year, which moves far fewer rows than grouping or joining by month would.
    """
    unioned = union_all(
        df.selectExpr(
            *keys,
            f"year({month_column}) AS _year",
            f"{12 * side} + coalesce(month({month_column}), 1) AS _counter",
        )
        for side, df in enumerate(sides.values())
    )
    counters = {
        f"_count_{n}": f"count_if(_counter = {n})"
        for n in range(1, 12 * len(sides) + 1)
    }
    month_structs = ", ".join(
        f"struct({month} AS _month, "
        + ", ".join(
            f"_count_{12 * side + month} AS {name}" for side, name in enumerate(sides)
        )
        + ")"
        for month in range(1, 13)
    )
    return (
        aggregate_by_keys(unioned, [*keys, "_year"], **counters)
        .selectExpr(*keys, "_year", f"inline(array({month_structs}))")
        .filter(" OR ".join(f"{name} > 0" for name in sides))
        .selectExpr(*keys, f"make_date(_year, _month, 1) AS {month_column}", *sides)
    )
