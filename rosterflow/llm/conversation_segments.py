"""Split conversations into bounded-length paths of turn digests, so that no task holds an entire long conversation.

Each segment's path starts with its *anchor*, a digest of all preceding turns. Conversations with a common prefix
therefore have the same anchors within that prefix. Every segment except a conversation's last is full and stores the
next segment's anchor in ``onward``. The last segment is never full and may contain no turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import whole_text
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.sources.scratch import checkpoint_lookup_table, write_scratch_table

SEGMENT_KEYS = ["conv_id", "start"]

_WORD = r"[^\x20\x09-\x0D]+"
_SORTED_STEPS = "sort_array(collect_list(step))"


def turn_digest() -> Column:
    """Return a digest of a turn's ``role`` and ``text``."""
    role = whole_text("role")
    digest = F.sha2(F.concat_ws(":", F.length(role), role, whole_text()), 256)
    return F.unhex(F.substring(digest, 1, 32)).alias("turn_digest")


def _add_turn_positions(steps: DataFrame) -> DataFrame:
    """Add ``place``, each step's 0-based position in its conversation, using per-partition row numbers and offsets."""
    partitioned = steps.repartitionByRange(
        "conv_id", "step", "copy"
    ).sortWithinPartitions("conv_id", "step")
    numbered = write_scratch_table(
        partitioned.withColumns(
            {"row": F.monotonically_increasing_id(), "task": F.spark_partition_id()}
        )
    )
    partition_sizes = aggregate_by_keys(
        numbered, ["conv_id", "task"], size="count(*)", first="min(row)"
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY conv_id ORDER BY task) - size - first AS shift"
    )
    offsets = checkpoint_lookup_table(
        partition_sizes.selectExpr("conv_id", "task", offset_expr)
    )
    return numbered.join(offsets, ["conv_id", "task"]).selectExpr(
        "conv_id", "step", "row + shift AS place"
    )


def _anchor_hash(frame_end: str) -> str:
    """Return SQL for a running XOR over 120 bits of each segment digest.

    Each digest includes the segment's start offset, so the result is order-sensitive.
    """
    frame = f"PARTITION BY conv_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    halves = (
        f"bit_xor(bigint(conv(substr(digest, {pos}, 15), 16, 10))) OVER ({frame})"
        for pos in (1, 16)
    )
    return f"binary(concat_ws(':', {', '.join(halves)}))"


def _split_into_segments(
    steps: DataFrame, turn_counts: DataFrame, segment_turns: int
) -> DataFrame:
    """Split conversations into segments, given their ``n_turns`` in ``turn_counts``.

    Only one digest per segment goes through the per-conversation window.
    """
    end_markers = turn_counts.selectExpr("conv_id", "n_turns AS place")
    positioned = union_all([_add_turn_positions(steps), end_markers]).selectExpr(
        "*", f"place - place % {segment_turns} AS start"
    )
    segments = write_scratch_table(
        aggregate_by_keys(positioned, SEGMENT_KEYS, steps=_SORTED_STEPS)
    )
    digests = segments.selectExpr(
        *SEGMENT_KEYS,
        "sha2(to_json(struct(start, steps.turn_digest AS path)), 256) AS digest",
    )
    anchor_exprs = (
        f"{_anchor_hash('1 PRECEDING')} AS anchor",
        f"{_anchor_hash('CURRENT ROW')} AS onward",
    )
    return segments.join(digests.selectExpr(*SEGMENT_KEYS, *anchor_exprs), SEGMENT_KEYS)


def build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Materialize one row per segment: ``conv_id``, ``start`` (turn offset), ``path``, ``words`` and ``onward``."""
    if segment_turns < 1:
        raise ValueError("A segment has room for at least one turn")
    conv_id = F.col("conv_id").cast("long")
    word_count = F.regexp_count(whole_text(), F.lit(_WORD)).alias("n_words")
    turn_steps = turns.select(
        conv_id, F.struct("turn", turn_digest(), word_count).alias("step")
    )
    all_steps = (
        turn_steps
        if conv_ids is None
        else union_all([turn_steps, conv_ids.select(conv_id).distinct()])
    )
    # Materialize this tiebreaker so that duplicate rows are partitioned deterministically across task retries.
    steps = write_scratch_table(
        all_steps.filter("conv_id IS NOT NULL").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    turn_counts = aggregate_by_keys(steps, ["conv_id"], n_turns="count(step.n_words)")
    long_convs = checkpoint_lookup_table(
        turn_counts.filter(f"n_turns >= {segment_turns}")
    )

    short_convs = aggregate_by_keys(
        steps.join(long_convs, "conv_id", "left_anti"), ["conv_id"], steps=_SORTED_STEPS
    )
    segment_dfs = [
        short_convs.selectExpr(
            "*", "0L AS start", "binary('') AS anchor", "binary(NULL) AS onward"
        )
    ]
    if not long_convs.isEmpty():
        segment_dfs.append(
            _split_into_segments(
                steps.filter("step IS NOT NULL").join(
                    long_convs, "conv_id", "left_semi"
                ),
                long_convs,
                segment_turns,
            )
        )
    return write_scratch_table(
        union_all(segment_dfs).selectExpr(
            *SEGMENT_KEYS,
            "array(anchor) || steps.turn_digest AS path",
            "array(0) || steps.n_words AS words",
            f"IF(size(steps) = {segment_turns}, onward, NULL) AS onward",
        )
    )
