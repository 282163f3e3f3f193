"""Incremental token counts that are updated after edits without re-encoding the whole document.

Each document has a segment tree over its pre-tokens. An edit is located by position, the affected leaves are
re-encoded with some context on either side, and their ancestors' sums are updated. Trees are stored in a column
alongside the text, so neither counting nor editing requires a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rosterflow.llm.batch_encoding import BatchEncoder
from rosterflow.llm.batches import map_columns, map_rows
from rosterflow.llm.documents import whole_text
from rosterflow.llm.vocabulary import ID_BYTES, Vocabulary

_LEAF_PRE_TOKENS = 16
# Encoding uses many times the memory of its input, so longer texts are encoded in chunks of this size.
_PIECE_CHARS = 1 << 20
_TOKEN_COUNT_SCHEMA = (
    "text string, tree struct<chars: array<int>, tokens: array<int>>, n_tokens bigint"
)

type Leaf = tuple[int, int]


def _compute_node_sums(leaves: list[int]) -> list[int]:
    """Compute each node's subtree sum, level by level from the leaves up."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


class SegmentTree(NamedTuple):
    """Character and token counts per subtree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        return cls(
            _compute_node_sums([chars for chars, _ in leaves]),
            _compute_node_sums([tokens for _, tokens in leaves]),
        )

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing a character position (clamped to the text) and that leaf's start offset."""
        node, start = 1, 0
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= position:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Replace an inclusive range of leaves in place, or build a new tree if the new leaves do not fit."""
        free_slots = last - first + 1 - len(leaves)
        if free_slots < 0:
            old_nodes = list(zip(self.chars, self.tokens, strict=True))
            return self.over(
                [
                    leaf
                    for leaf in [
                        *old_nodes[len(old_nodes) // 2 : first],
                        *leaves,
                        *old_nodes[last + 1 :],
                    ]
                    if leaf[0]
                ]
            )
        for node, leaf in enumerate([*leaves, *[(0, 0)] * free_slots], first):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_children(node)
        return self

    def _add_children(self, node: int) -> None:
        for sums in self:
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_leaves(
    vocabulary: Vocabulary, pre_tokens: list[str], size: int = _LEAF_PRE_TOKENS
) -> list[Leaf]:
    groups = (
        pre_tokens[offset : offset + size] for offset in range(0, len(pre_tokens), size)
    )
    return [
        (sum(map(len, group)), len(vocabulary.encode(group)) // ID_BYTES)
        for group in groups
    ]


def _apply_edit(
    vocabulary: Vocabulary, text: str, tree: SegmentTree, edit: dict
) -> tuple[str, SegmentTree, int]:
    """Apply one edit and return the updated text and tree, and the number of re-encoded characters."""
    start = min(max(edit["start"] or 0, 0), len(text))
    end = min(start + max(edit["length"] or 0, 0), len(text))
    edited_text = text[:start] + (edit["replacement"] or "") + text[end:]

    # Pre-token boundaries more than vocabulary.context characters from the edit are unaffected.
    first, region_start = tree.find(start - vocabulary.context)
    last, last_start = tree.find(end + vocabulary.context)
    region_size = (
        last_start + tree.chars[last] + len(edited_text) - len(text) - region_start
    )
    pre_tokens = vocabulary.split(
        edited_text[region_start : region_start + region_size + vocabulary.context]
    )
    del pre_tokens[[0, *accumulate(map(len, pre_tokens))].index(region_size) :]

    # Leaves may grow to twice their default size before the tree is rebuilt.
    leaf_size = max(-(-len(pre_tokens) // (last - first + 1)), 1)
    leaves = _build_leaves(
        vocabulary,
        pre_tokens,
        leaf_size if leaf_size <= 2 * _LEAF_PRE_TOKENS else _LEAF_PRE_TOKENS,
    )
    return edited_text, tree.replace(first, last, leaves), region_size


def _build_tree_incrementally(vocabulary: Vocabulary, text: str) -> SegmentTree:
    """Build a tree by encoding the text in chunks. Pre-tokens near the end of a chunk carry over to the next."""
    leaves, carryover = [], ""
    for start in range(0, len(text), _PIECE_CHARS):
        pre_tokens = vocabulary.split(carryover + text[start : start + _PIECE_CHARS])
        carryover = ""
        while pre_tokens and len(carryover) < vocabulary.context:
            carryover = pre_tokens.pop() + carryover
        leaves += _build_leaves(vocabulary, pre_tokens)
    return SegmentTree.over(
        leaves + _build_leaves(vocabulary, vocabulary.split(carryover))
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``text``, ``tree`` and ``n_tokens``. Store the result for :func:`apply_edits`.

    A null text becomes an empty string with no tokens, and very long texts are encoded in chunks. Rows are
    independent, so null or duplicate ids pass through and empty input gives empty output. Other columns are
    ignored, and including an output column name in ``keep`` is an error.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        BatchEncoder(vocabulary)
    )

    def count_batch(texts: list[str]) -> Iterator[tuple[str, SegmentTree, int]]:
        if len(texts) == 1 and len(texts[0]) > _PIECE_CHARS:
            tree = _build_tree_incrementally(
                broadcast_encoder.value.vocabulary, texts[0]
            )
            yield texts[0], tree, tree.tokens[1]
            return
        batch = broadcast_encoder.value.encode(texts)
        for text, (start, end) in zip(
            texts, pairwise(batch.first_pre_token), strict=True
        ):
            leaf_bounds = np.append(np.arange(start, end, _LEAF_PRE_TOKENS), end)
            char_counts = np.diff(batch.first_char[leaf_bounds])
            token_counts = np.diff(batch.first_id[leaf_bounds])
            tree = SegmentTree(
                _compute_node_sums(char_counts.tolist()),
                _compute_node_sums(token_counts.tolist()),
            )
            yield text, tree, tree.tokens[1]

    return map_columns(docs, count_batch, [whole_text()], _TOKEN_COUNT_SCHEMA, keep)


def apply_edits(
    counted_docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply each row's ``edits`` and return the updated text, tree and token count, plus ``reencoded_chars``.

    ``edits`` is an array of ``(start, length, replacement)``, measured in code points with 0-based offsets. Edits
    apply in order, each to the result of the previous one. Ranges are clipped to the text, a null start or length
    is 0, a null replacement is empty, and a null array or edit is a no-op. The result can be edited again.

    A null text is treated as empty and a null tree is built first, so unmatched edits from an outer join create
    a new document. Other edge cases are handled as in :func:`count_tokens`.
    """
    broadcast_vocabulary = counted_docs.sparkSession.sparkContext.broadcast(vocabulary)

    def apply_row_edits(
        text: str, stored_tree: dict | None, edits: list[dict | None] | None
    ) -> tuple[str, SegmentTree, int, int]:
        tree, reencoded_chars = (
            (SegmentTree(**stored_tree), 0)
            if text and stored_tree
            else (
                _build_tree_incrementally(broadcast_vocabulary.value, text),
                len(text),
            )
        )
        for edit in filter(None, edits or []):
            text, tree, region_size = _apply_edit(
                broadcast_vocabulary.value, text, tree, edit
            )
            reencoded_chars += region_size
        return text, tree, tree.tokens[1], reencoded_chars

    return map_rows(
        counted_docs,
        apply_row_edits,
        [whole_text(), "tree", "edits"],
        f"{_TOKEN_COUNT_SCHEMA}, reencoded_chars bigint",
        keep,
    )
