"""Joins and row numbering that handle key skew on any side of the join.

Adaptive query execution splits skewed partitions only on the left side of a left join, and only for a
standalone join. Here the side with the most rows for a hot key is salted, and the other sides' rows for
that key are replicated to every salt bucket.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.relational import (
    colocate,
    digest,
    left_joins,
    aggregate_by_keys,
    union_all,
)
from rosterflow.session import shuffle_partitions
from rosterflow.sources.scratch import checkpoint, checkpoint_lookup_table

_HOT_KEY_ROW_THRESHOLD = 2000
# A key outside a side's top K holds less than 1/K of that side's rows, and is joined without salting.
_HOT_KEYS_PER_SIDE = 200
# Salt buckets (slices) are hash-partitioned, so each task needs several for the load to be even.
_SLICES_PER_TASK = 8
_MIN_SLICE_ROWS = 100
_FREQUENT_KEYS_PER_TASK = 2


class HotKey(NamedTuple):
    """A hot key's hash, the join side with the most rows for it, and that side's row count."""

    hash: int
    side: int
    rows: int


def _is_hot(keys: Sequence[str], hot: Sequence[HotKey]) -> str:
    return (
        f"{digest(keys)} IN ({', '.join(f'{key.hash}L' for key in hot)})"
        if hot
        else "false"
    )


def find_hot_keys(sides: Mapping[int, DataFrame], keys: Sequence[str]) -> list[HotKey]:
    """Detect the hot keys of indexed join sides with a frequent-items sketch, in one pass that shuffles no rows."""
    hashes = union_all(
        rows.selectExpr(f"{side} AS side", f"{digest(keys)} AS key")
        for side, rows in sides.items()
    )
    top_keys = aggregate_by_keys(
        hashes, ["side"], top=f"approx_top_k(key, {_HOT_KEYS_PER_SIDE})"
    )
    hot_counts = (
        top_keys.selectExpr("side", "inline(top) AS (key, total)")
        .filter(f"total >= {_HOT_KEY_ROW_THRESHOLD}")
        .collect()
    )
    largest_by_hash = {
        row.key: HotKey(row.key, row.side, row.total)
        for row in sorted(hot_counts, key=lambda row: row.total)
    }
    return list(largest_by_hash.values())


def _colocated_left_joins(sides: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return left_joins(colocate(sides[0], *keys), sides[1:], keys)


def skew_aware_left_joins(
    sides: Sequence[DataFrame], keys: Sequence[str], hot: Sequence[HotKey] = ()
) -> DataFrame:
    """Left-join the first side to each of the others, salting hot keys. The joins share one shuffle.

    All rows of a non-hot key end up in one partition. The ``side`` of each entry in ``hot`` is an index
    into ``sides``.
    """
    if not hot:
        return _colocated_left_joins(sides, keys)
    max_slices = _SLICES_PER_TASK * shuffle_partitions(sides[0].sparkSession)
    salt_plan_entries = ", ".join(
        f"{key.hash}L, struct({key.side} AS side, {min(key.rows // _MIN_SLICE_ROWS, max_slices)} AS slices)"
        for key in hot
    )
    salt_plan_expr = f"IF({_is_hot(keys, hot)}, map({salt_plan_entries})[{digest(keys)}], struct(0 AS side, 1 AS slices))"

    def add_salt(side: int, rows: DataFrame) -> DataFrame:
        if any(key.side == side for key in hot):
            # The salt depends on row position, so the order must be deterministic across task retries.
            rows = rows.sortWithinPartitions(
                *keys, *(name for name in rows.columns if name not in keys)
            )
        return rows.selectExpr(
            "*", f"{salt_plan_expr} AS _plan", "monotonically_increasing_id() AS _row"
        ).selectExpr(
            "* EXCEPT (_plan, _row)",
            f"explode(IF(_plan.side = {side}, array(_row % _plan.slices), sequence(0L, _plan.slices - 1))) AS _slice",
            f"_plan.side = {side} AS _dealt_{side}",
        )

    # A salt bucket with no row from the salted side holds only replicas, which must not appear as unmatched rows.
    salted_flags = [f"_dealt_{side}" for side in range(len(sides))]
    joined = _colocated_left_joins(
        [add_salt(side, rows) for side, rows in enumerate(sides)], [*keys, "_slice"]
    )
    return joined.filter(" OR ".join(salted_flags)).drop("_slice", *salted_flags)


def _number_by_ranges(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number each group's rows like ``row_number``, using range partitioning to spread a group across tasks.

    Rows are checkpointed as soon as they are assigned an ID, so that a task retry cannot change it.
    """
    sort_columns = [*group_keys, *map(F.desc, order_by), "_row"]
    with_row_id = checkpoint(
        rows.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    range_partitioned = with_row_id.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    indexed = checkpoint(
        range_partitioned.withColumns(
            {"_row": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}
        )
    )
    preceding_rows_expr = f"sum(_rows) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY _range) - _rows"
    range_stats = aggregate_by_keys(
        indexed, [*group_keys, "_range"], _rows="count(*)", _first="min(_row)"
    )
    offsets = checkpoint_lookup_table(
        range_stats.selectExpr(
            *group_keys, "_range", f"{preceding_rows_expr} - _first + 1 AS _shift"
        )
    )
    return indexed.join(offsets, [*group_keys, "_range"]).selectExpr(
        *rows.columns, "_row + _shift AS place"
    )


def left_joins_with_row_number(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    hot: Sequence[HotKey],
    group_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join like :func:`skew_aware_left_joins` and add ``place``, the row number per key and ``group_column`` value.

    Rows are numbered from 1 in descending ``order_by`` order, for hot and non-hot keys alike. Keys must not be null.
    """
    group_keys = [*keys, group_column]
    is_hot = _is_hot(keys, hot)
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(*map(F.desc, order_by))
    )
    numbered = _colocated_left_joins(
        [rows.filter(f"NOT {is_hot}") for rows in sides], keys
    ).withColumn("place", row_number)
    if not hot:
        return numbered
    hot_joined = skew_aware_left_joins(
        [rows.filter(is_hot) for rows in sides], keys, hot
    )
    return numbered.unionByName(_number_by_ranges(hot_joined, group_keys, order_by))


def skew_join_by_count(
    rows: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a table with one row per key and that key's row count in ``count_column``.

    The most frequent keys are broadcast. Every other key holds less than half a task's share of the rows, so the
    remaining shuffle is balanced. Both sides are read twice, so materialize them first.
    """
    max_broadcast_keys = _FREQUENT_KEYS_PER_TASK * shuffle_partitions(rows.sparkSession)
    top_keys = checkpoint_lookup_table(
        key_counts.orderBy(F.desc(count_column), *keys).limit(max_broadcast_keys)
    )
    keys = list(keys)
    return rows.join(top_keys, keys).unionByName(
        rows.join(top_keys, keys, "left_anti").join(key_counts, keys, how)
    )


def hot_key_sketch_sql(key: str) -> str:
    """Return a SQL aggregate that estimates the hot values of ``key`` and yields their hashes. Nulls are excluded."""
    top_k_expr = (
        f"approx_top_k(IF({key} IS NULL, 0L, xxhash64({key})), {_HOT_KEYS_PER_SIDE})"
    )
    return f"filter({top_k_expr}, found -> found.item != 0 AND found.count >= {_HOT_KEY_ROW_THRESHOLD}).item"


def look_up(
    rows: DataFrame, unique: DataFrame, key: str, hot: Sequence[int]
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per key.

    The few keys whose hashes are in ``hot`` (see :func:`hot_key_sketch_sql`) use a broadcast join to avoid a shuffle.
    """
    if not hot:
        return rows.join(unique, key, "left")
    is_hot = f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    hot_joined = rows.filter(is_hot).join(
        F.broadcast(unique.filter(is_hot)), key, "left"
    )
    return hot_joined.unionByName(
        rows.filter(f"NOT {is_hot}").join(unique, key, "left")
    )
