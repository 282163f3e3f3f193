"""Build a prefix trie of conversations to find shared leading turns and the number of words saved by reusing them.

Turns are hashed in the scan stage, so no text is shuffled. Conversations are range-partitioned into shards by
lexicographic order and then by id, which spreads out even identical conversations. Each shard is inserted into a
z-fast trie, whose edges are expanded to one node per turn.

In sorted order, a conversation's contribution to the trie depends only on its predecessor. Each shard therefore also
receives the last conversation of the previous shard and reports only what it adds beyond that. Statistics for nodes
on a shard boundary (``on_seam``) can then be summed, and all other nodes need no merging.

Long conversations are split into segments, and segments with the same anchor form their own trie. Tries below the
root trie are aggregated in an earlier pass. Each trie's totals are attributed to its smallest conversation id, which
propagates them to the ancestor tries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batches import map_groups, map_partitions
from rosterflow.llm.conversation_segments import (
    SEGMENT_KEYS,
    build_segments,
    turn_digest,
)
from rosterflow.llm.documents import whole_text
from rosterflow.llm.zfast import Node, Prefixes, ZFastTrie, prefix_hashes
from rosterflow.operators.relational import first_per_key, aggregate_by_keys, union_all
from rosterflow.session import shuffle_partitions
from rosterflow.sources.scratch import checkpoint_lookup_table, write_scratch_table

_BATCH_SEGMENTS = 1024
_NODE_COLUMNS = ["node_id", "parent_id", "depth", "turn_digest", "n_words"]
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SHARD_NODE_SCHEMA = """
    node_id binary, parent_id binary, depth long, turn_digest binary, n_words long, conv_id long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>, on_seam boolean"""


def _assign_shards(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Assign each segment a ``shard``, and copy each shard's last segment into the next, flagged as ``carried``."""
    total_size = segments.selectExpr("coalesce(sum(size(words)), 0)").first()[0]
    num_shards = max(
        shuffle_partitions(segments.sparkSession), -(-total_size // shard_turns)
    )
    partitioned = segments.repartitionByRange(num_shards, "path", "conv_id")
    sharded = write_scratch_table(
        partitioned.withColumn("shard", F.spark_partition_id())
    )
    last_segments = aggregate_by_keys(
        sharded, ["shard"], last="max(struct(path, conv_id, start, words, onward))"
    )
    carried = last_segments.selectExpr(
        "last.*", "shard + 1 AS shard", "true AS carried"
    )
    return union_all([sharded.selectExpr("*", "false AS carried"), carried])


class _Segment(NamedTuple):
    conv_id: int
    start: int
    path: list[bytes]
    words: list[int]
    onward: bytes | None
    carried: bool
    below: dict[str, int] | None = None


@dataclass(slots=True)
class _SubtreeStats:
    least_id: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def add(self, members: int, min_id: int) -> None:
        self.members += members
        self.least_id = min_id if self.least_id is None else min(self.least_id, min_id)


def _compute_subtree_stats(
    trie: ZFastTrie, segments: list[_Segment]
) -> dict[Node, _SubtreeStats]:
    """Compute member, child and leaf counts for each compacted node, bottom-up."""
    stats_by_node = {node: _SubtreeStats() for node in trie.bottom_up()}
    for node, stats in stats_by_node.items():
        stats.leaves = stats.leaves or 1
        for segment in map(segments.__getitem__, node.ends):
            stats.add(1, segment.conv_id)
            if segment.below:
                stats.children += segment.below["children"]
                stats.leaves += segment.below["leaves"]
                stats.saved += segment.below["saved"]
        if parent_stats := stats_by_node.get(node.parent):
            parent_stats.add(stats.members, stats.least_id)
            parent_stats.children += 1
            parent_stats.leaves += stats.leaves
    return stats_by_node


def _get_node_identity(segment: _Segment, hashes: Prefixes, level: int) -> tuple:
    """Return the ``_NODE_COLUMNS`` values for the node at ``level`` of a segment's path.

    The last node of a full segment takes the id of the next segment's anchor (``onward``).
    """
    if level == 1:
        return hashes[1], None, segment.start, None, 0
    node_id = (
        prefix_hashes([segment.onward])[1]
        if segment.onward and level == len(segment.path)
        else hashes[level]
    )
    return (
        node_id,
        hashes[level - 1],
        segment.start + level - 1,
        segment.path[level - 1],
        segment.words[level - 1],
    )


def _build_shard_nodes(shard: pa.Table) -> Iterator[tuple]:
    """Build a shard's trie and expand its edges, excluding the carried segment's contribution from all statistics.

    Anchors form the first level and are emitted as nodes without a parent.
    """
    segments = [_Segment(**row) for row in shard.drop_columns("shard").to_pylist()]
    trie = ZFastTrie()
    for batch in batched(segments, _BATCH_SEGMENTS):
        trie.insert(prefix_hashes(segment.path) for segment in batch)
    carried_prefixes = {
        prefix
        for segment in segments
        if segment.carried
        for prefix in prefix_hashes(segment.path)
    }
    boundary_prefixes = carried_prefixes.union(
        prefix_hashes(max(segment.path for segment in segments))
    )

    stats_by_node = _compute_subtree_stats(trie, segments)
    for node, stats in stats_by_node.items():
        if node is trie.root:
            continue
        parent_stats = stats_by_node[node.parent]
        representative = segments[node.witness]
        hashes = trie.sequences[node.witness]
        ending_segments = map(segments.__getitem__, node.ends)
        ending_ids = sorted(
            segment.conv_id
            for segment in ending_segments
            if not (segment.carried or segment.onward)
        )
        n_children = stats.children
        top_level = node.parent.depth + 1
        for level in range(node.depth, top_level - 1, -1):
            stats.saved += (stats.members - 1) * representative.words[level - 1]
            is_carried = hashes[level] in carried_prefixes
            has_carried_child = is_carried and level + 1 < len(carried_prefixes)
            totals = (
                stats.members - is_carried,
                n_children - has_carried_child,
                stats.leaves - is_carried,
                stats.saved,
            )
            parent_conv_id = (
                None
                if level == 1
                else (parent_stats if level == top_level else stats).least_id
            )
            yield *_get_node_identity(
                representative, hashes, level
            ), stats.least_id, parent_conv_id, *totals, ending_ids, hashes[
                level
            ] in boundary_prefixes
            n_children, ending_ids = 1, []
        parent_stats.saved += stats.saved


def _expand_segments(segments: DataFrame, shard_turns: int) -> DataFrame:
    return map_groups(
        _assign_shards(segments, shard_turns),
        "shard",
        _build_shard_nodes,
        _SHARD_NODE_SCHEMA,
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge per-shard partial aggregates into one row per node."""
    return aggregate_by_keys(
        partial_nodes,
        _NODE_COLUMNS,
        conv_id="min(conv_id)",
        **{name: f"sum({name})" for name in _TOTAL_COLUMNS},
    )


def _add_descendant_totals(
    segments: DataFrame, segment_turns: int, shard_turns: int
) -> DataFrame:
    """Add ``below``, the descendant-trie totals for each segment's last node that are attributed to its conversation."""
    continuations = segments.filter("start > 0")
    if continuations.isEmpty():
        return segments
    # Each descendant trie replaces one leaf, so subtract one from its leaf count.
    totals = _merge_partial_nodes(
        _expand_segments(continuations, shard_turns).filter("parent_id IS NULL")
    ).selectExpr(
        "conv_id",
        "depth AS start",
        "n_children AS children",
        "n_leaves - 1 AS leaves",
        "saved_tokens AS saved",
    )
    segment_totals = (
        continuations.select(SEGMENT_KEYS).join(totals, SEGMENT_KEYS, "left").fillna(0)
    )
    suffix_window = (
        "OVER (PARTITION BY conv_id ORDER BY start DESC ROWS UNBOUNDED PRECEDING)"
    )
    below_expr = f"struct(children, sum(leaves) {suffix_window} AS leaves, sum(saved) {suffix_window} AS saved) AS below"
    descendant_totals = segment_totals.selectExpr(
        "conv_id", below_expr, f"start - {segment_turns} AS start"
    )
    return write_scratch_table(segments.join(descendant_totals, SEGMENT_KEYS, "left"))


def _hash_runs(runs: Iterator[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
    for node_id, node_runs in groupby(runs, itemgetter(0)):
        digest = sha256(next(node_runs)[1].encode())
        for _, joined_ids in node_runs:
            digest.update(f",{joined_ids}".encode())
        yield node_id, digest.hexdigest()


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. ``nodes`` has one row per distinct prefix of turns, including the empty root.

    * ``node_id``, ``parent_id`` and ``depth``. Ids depend only on the turns, so they are stable across builds.
    * ``turn_digest`` and ``n_words`` of the node's last turn.
    * ``n_convs``: the number of conversations with this prefix.
    * ``conv_id`` and ``parent_conv_id``: the smallest conversation id under the node and under its parent.
    * ``n_children`` and ``n_leaves``: the number of children, and of leaves in the subtree (including the node itself).
    * ``saved_tokens``: the words saved in the subtree by processing each turn once instead of once per conversation.

    ``endings`` lists the ``conv_ids`` that end at each ``node_id``, as sorted runs of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the non-root nodes joined with the ``role`` and ``text`` of their last turn."""
        join_keys = ["conv_id", "turn_digest"]
        turn_columns = [whole_text(name).alias(name) for name in ("role", "text")]
        return self.nodes.join(
            first_per_key(
                turns.select("conv_id", turn_digest(), *turn_columns), join_keys, "role"
            ),
            join_keys,
        )

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-joined ids that end at each node.

        Partial digests cannot be merged, so each node's runs are streamed through the hash in order.
        """
        sorted_endings = self.endings.repartition("node_id").sortWithinPartitions(
            "node_id", F.col("conv_ids")[0]
        )
        runs = sorted_endings.selectExpr("node_id", "array_join(conv_ids, ',')")
        digests = map_partitions(runs, _hash_runs, "node_id binary, ends_sha256 string")
        return self.nodes.join(digests, "node_id", "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_turns: int = 200_000,
    segment_turns: int = 256,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows. Turns are equal if their role and text match.

    ``conv_ids`` may list additional conversations; those without turns end at the root. Each task holds about
    ``shard_turns`` turns, at a few hundred bytes per turn regardless of text length. Conversations can be any length:
    they are split into segments of ``segment_turns`` turns, which affects only the node ids at that depth and deeper.

    A null role or text is treated as an empty string. Turns are ordered by ``turn`` (nulls first) and then by digest;
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. If there are no conversations,
    the trie is empty and has no root. Other columns are ignored.
    """
    segments = _add_descendant_totals(
        build_segments(turns, conv_ids, segment_turns), segment_turns, shard_turns
    )
    shard_nodes = write_scratch_table(_expand_segments(segments, shard_turns))

    boundary_nodes = write_scratch_table(
        _merge_partial_nodes(shard_nodes.filter("on_seam"))
    )
    parents = checkpoint_lookup_table(
        boundary_nodes.selectExpr(
            "node_id AS parent_id", "conv_id AS least_above"
        ).distinct()
    )
    # Drop non-root anchors, since each already appears as the last node of the preceding segments.
    merged_nodes = union_all(
        [shard_nodes.filter("NOT on_seam"), boundary_nodes]
    ).filter("parent_id IS NOT NULL OR depth = 0")
    nodes = merged_nodes.join(parents, "parent_id", "left")
    return PrefixTrie(
        nodes.selectExpr(
            *_NODE_COLUMNS,
            "conv_id",
            "coalesce(least_above, parent_conv_id) AS parent_conv_id",
            *_TOTAL_COLUMNS,
        ),
        shard_nodes.filter("size(ends) > 0").selectExpr("node_id", "ends AS conv_ids"),
    )
