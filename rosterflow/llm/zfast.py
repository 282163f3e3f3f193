"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over sequences of symbols.

This is a compacted trie with a hash table of handles. A node's handle is its prefix at the depth with the most trailing
zero bits among those that its edge spans. A binary search that always probes such a depth finds where a sequence
exits the trie in a logarithmic number of lookups, regardless of how many nodes are on the path.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate

_HASH_BYTES = 16

# A sequence's prefix hashes, indexed by prefix length and starting with the empty prefix.
type Prefixes = Sequence[bytes]


def prefix_hashes(symbols: Iterable[bytes]) -> Prefixes:
    """Compute a chained hash for every prefix of a sequence."""

    def extend_hash(prefix_hash: bytes, symbol: bytes) -> bytes:
        return blake2b(prefix_hash + symbol, digest_size=_HASH_BYTES).digest()

    return list(accumulate(symbols, extend_hash, initial=bytes(_HASH_BYTES)))


def two_fattest(low: int, high: int) -> int:
    """Return the 2-fattest number in ``(low, high]``, which is the one with the most trailing zero bits."""
    return high & -(1 << (low ^ high).bit_length() - 1)


@dataclass(slots=True, eq=False)
class Node:
    """A trie node. ``witness`` is the index of a sequence passing through it, and ``ends`` indexes those ending here."""

    parent: "Node | None"
    depth: int
    witness: int
    ends: list[int] = field(default_factory=list)


class ZFastTrie:
    """A trie over ``sequences``, which are indexed from 0 in insertion order."""

    def __init__(self):
        self.sequences: list[Prefixes] = []
        self.root = Node(None, 0, 0)
        self.handles: dict[bytes, Node] = {}
        self._by_first_step: dict[bytes, Node] = {}

    def exit_of(self, prefixes: Prefixes) -> tuple[Node, int]:
        """Return a sequence's exit node (it leaves the trie at that node or along its edge) and the matched depth."""
        node, high = self.root, len(prefixes) - 1
        while node.depth < high:
            probe_depth = two_fattest(node.depth, high)
            if matched_node := self.handles.get(prefixes[probe_depth]):
                node = matched_node
            else:
                high = probe_depth - 1
        # The search has found the exit node, or its parent if the sequence diverges before that node's handle.
        if node.depth + 1 < len(prefixes):
            node = self._by_first_step.get(prefixes[node.depth + 1], node)
        if node is self.root:
            return node, 0
        extent = self.sequences[node.witness]
        depths = range(min(node.depth + 1, len(prefixes)))
        return (
            node,
            bisect_left(
                depths, True, node.parent.depth, key=lambda n: prefixes[n] != extent[n]
            )
            - 1,
        )

    def insert(self, batch: Iterable[Prefixes]) -> None:
        """Insert a batch by finding all of its exit points in the current trie, then splitting edges and adding leaves.

        If several sequences need the same new edge, the longest creates it and the others are retried.
        """
        start_index = len(self.sequences)
        self.sequences += batch
        pending = sorted(
            range(start_index, len(self.sequences)),
            key=lambda index: -len(self.sequences[index]),
        )
        while pending:
            exits, pending = [
                (index, *self.exit_of(self.sequences[index])) for index in pending
            ], []
            # An exit node remains the lower part of a split edge, so shallow splits keep deeper exits valid.
            for index, node, depth in sorted(
                exits, key=lambda exit_point: exit_point[-1]
            ):
                branch_node = self._node_at(node, depth)
                prefixes = self.sequences[index]
                if depth + 1 == len(prefixes):
                    branch_node.ends.append(index)
                elif prefixes[depth + 1] in self._by_first_step:
                    pending.append(index)
                else:
                    self._register(Node(branch_node, len(prefixes) - 1, index, [index]))

    def bottom_up(self) -> list[Node]:
        """Return all nodes, with children before their parents."""
        return sorted([self.root, *self.handles.values()], key=lambda node: -node.depth)

    def _node_at(self, node: Node, depth: int) -> Node:
        """Return the node at ``depth`` on the edge leading to ``node``, splitting the edge if necessary."""
        if depth == node.depth:
            return node
        if depth > node.parent.depth:
            node.parent = Node(node.parent, depth, node.witness)
            # One of the two new edges reuses the old handle, so no entry goes stale.
            self._register(node.parent)
            self._register(node)
        return node.parent

    def _register(self, node: Node) -> None:
        extent = self.sequences[node.witness]
        self.handles[extent[two_fattest(node.parent.depth, node.depth)]] = node
        self._by_first_step[extent[node.parent.depth + 1]] = node
