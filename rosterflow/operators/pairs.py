"""Generate candidate pairs for similarity searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterflow.operators.relational import colocate

_BLOCK_SIZE = 500


def candidate_pairs(
    members: DataFrame, bucket_keys: Sequence[str], member_column: str, size_column: str
) -> DataFrame:
    """Return the pairs ``a < b`` of pre-filtered members that share a bucket.

    ``size_column`` holds an upper bound on the bucket's member count. Large buckets are split into
    blocks, and each pair of blocks is a separate join key, so no key yields more than about
    ``_BLOCK_SIZE`` squared pairs.
    """
    num_blocks = f"ceil({size_column} / {_BLOCK_SIZE})"
    blocked = members.filter(f"{size_column} > 1").selectExpr(
        *bucket_keys,
        member_column,
        f"pmod(xxhash64({member_column}), {num_blocks}) AS own",
        f"explode(sequence(0L, {num_blocks} - 1)) AS other",
    )
    join_keys = [*bucket_keys, "block_a", "block_b"]
    left = blocked.selectExpr(
        *bucket_keys, "own AS block_a", "other AS block_b", f"{member_column} AS a"
    )
    right = blocked.selectExpr(
        *bucket_keys, "other AS block_a", "own AS block_b", f"{member_column} AS b"
    )
    return (
        colocate(left, *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter("a < b")
        .select(*bucket_keys, "a", "b")
    )
