"""Test the conversation trie against brute-force prefix enumeration. All turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm.conversation_segments import build_segments
from rosterflow.llm.conversation_trie import build_prefix_trie
from rosterflow.llm.zfast import ZFastTrie, prefix_hashes, two_fattest
from tests.expected import row_multiset
from tests.llm.samples import LONG_TEXT, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
_WORDS = st.lists(
    st.builds(str.__mul__, st.sampled_from("ab"), st.integers(1, 9)), max_size=5
).map("".join)


def reference_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    subtrees = defaultdict(list)
    child_counts = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        child_counts[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)

    def build_node_row(node: tuple) -> tuple:
        ids = members[node]
        parent = members[node[:-1]][0] if node else None
        n_leaves = sum(not child_counts[subnode] for subnode in subtrees[node])
        saved_tokens = sum(
            (len(members[subnode]) - 1) * len(re.findall("[^ \t-\r]+", subnode[-1][1]))
            for subnode in subtrees[node]
            if subnode
        )
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        return (
            ids[0],
            len(node),
            parent,
            len(ids),
            child_counts[node],
            n_leaves,
            saved_tokens,
            sha256(ending_ids.encode()).hexdigest(),
        )

    return Counter(map(build_node_row, members))


def make_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def conversations_to_df(spark, conversations: dict[int, list[tuple[str, str]]]):
    return make_turns_df(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id, turns in conversations.items()
            for i, turn in enumerate(turns)
        ],
    )


def build_trie(spark, conversations: dict[int, list[tuple[str, str]]], **options):
    conv_ids = make_turns_df(spark, [(conv_id,) for conv_id in conversations])
    return build_prefix_trie(
        conversations_to_df(spark, conversations), conv_ids, **options
    )


def random_conversations(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations by extending earlier prefixes, covering duplicates, prefixes, branches and long edges."""
    rng, conversations = random.Random(seed), [[]]
    turn_pool = [
        (role, "so " * n_words)
        for role in ("user", "assistant")
        for n_words in range(3)
    ]
    for _ in range(count):
        conversations.append(
            rng.choice(conversations)[: rng.randrange(30)]
            + rng.choices(turn_pool, k=rng.choice([0, 0, 1, 2, 11]))
        )
    return dict(
        zip(
            rng.sample(range(-50, 5000), len(conversations)), conversations, strict=True
        )
    )


def hashed(word: str):
    return prefix_hashes(letter.encode() for letter in word)


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda n: n & -n
            )


@given(st.lists(st.lists(_WORDS, max_size=8), max_size=4), _WORDS)
def test_batch_inserts_build_compacted_trie_and_search_finds_longest_common_prefix(
    batches, query
):
    trie = ZFastTrie()
    words = [word for batch in batches for word in batch]
    for batch in batches:
        trie.insert(map(hashed, batch))
    extents = {
        node: words[node.witness][: node.depth] if node.depth else ""
        for node in trie.bottom_up()
    }
    assert sorted(extents.values()) == sorted(
        {"", *(commonprefix([left, right]) for left in words for right in words)}
    )
    assert {
        index: extent for node, extent in extents.items() for index in node.ends
    } == dict(enumerate(words))

    node, depth = trie.exit_of(hashed(query))
    assert depth == max((len(commonprefix([query, word])) for word in words), default=0)
    assert extents[node] == min(
        (extent for extent in extents.values() if extent.startswith(query[:depth])),
        key=len,
    )


def test_search_in_deep_trie_uses_logarithmic_handle_lookups():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, handle):
            self.probes += 1
            return super().get(handle)

    trie = ZFastTrie()
    path_hashes = hashed("a" * 1000)
    trie.insert([*path_hashes[:depth], depth.to_bytes(16)] for depth in range(1, 1002))
    trie.handles = ProbeCountingDict(trie.handles)
    assert (
        trie.exit_of(hashed("a" * 987 + "cc"))[1] == 987
        and 0 < trie.handles.probes <= 10
    )


@pytest.mark.parametrize(("count", "shard_turns"), [(3, 1), (400, 25), (400, 200_000)])
def test_nodes_are_independent_of_shard_size(spark, count, shard_turns):
    conversations = random_conversations(count + shard_turns, count)
    nodes = build_trie(
        spark, conversations, shard_turns=shard_turns
    ).with_ending_digests()
    assert row_multiset(nodes.select(NODE_COLUMNS)) == reference_trie_nodes(
        conversations
    )


@pytest.mark.parametrize(
    ("shard_turns", "segment_turns"), [(200_000, 1), (150, 3), (200_000, 4), (150, 11)]
)
def test_nodes_are_independent_of_segment_size(spark, shard_turns, segment_turns):
    conversations = random_conversations(segment_turns, 300)
    trie = build_trie(
        spark, conversations, shard_turns=shard_turns, segment_turns=segment_turns
    )
    assert row_multiset(
        trie.with_ending_digests().select(NODE_COLUMNS)
    ) == reference_trie_nodes(conversations)


def test_very_long_conversations_are_split_into_bounded_segments(spark):
    length, branch_depth = 20_000, 12_345
    text_expr = f"IF(conv_id = 2 AND turn >= {branch_depth}, 'another way', 'the usual reply') AS text"
    turns = spark.range(3 * length).selectExpr(
        "id % 3 AS conv_id", "id div 3 AS turn", "'user' AS role", text_expr
    )
    assert (
        build_segments(turns, None, 256).selectExpr("max(size(path))").first()[0]
        == 1 + 256
    )

    def build_shared_node_row(depth: int) -> tuple:
        saved_tokens = 3 * (length - max(depth, 1) + 1) + 3 * max(
            branch_depth - max(depth, 1) + 1, 0
        )
        n_children = 2 if depth == branch_depth else int(depth < length)
        return (
            0,
            depth,
            0 if depth else None,
            2 + (depth <= branch_depth),
            n_children,
            1 + (depth <= branch_depth),
            saved_tokens,
        )

    branch_rows = [
        (2, d, 0 if d == branch_depth + 1 else 2, 1, int(d < length), 1, 0)
        for d in range(branch_depth + 1, length + 1)
    ]
    nodes = build_prefix_trie(turns, shard_turns=5000).nodes
    assert row_multiset(nodes.select(NODE_COLUMNS[:-1])) == Counter(
        [*map(build_shared_node_row, range(length + 1)), *branch_rows]
    )


def test_corpus_trie_matches_reference(spark, corpus):
    conversations = defaultdict(list)
    path = f"{corpus}/conversations.parquet"
    for row in pq.read_table(path).sort_by("turn").to_pylist():
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    nodes = build_prefix_trie(spark.read.parquet(path)).with_ending_digests()
    assert row_multiset(nodes.select(NODE_COLUMNS)) == reference_trie_nodes(
        conversations
    )


@pytest.mark.parametrize("segment_turns", [2, 256])
def test_conversations_round_trip_through_trie(spark, segment_turns):
    conversations = random_conversations(1, 60)
    trie = build_trie(spark, conversations, segment_turns=segment_turns)
    nodes = {
        bytes(row.node_id): row
        for row in trie.with_turns(conversations_to_df(spark, conversations)).collect()
    }

    def reconstruct_turns(node_id: bytes) -> list[tuple[str, str]]:
        node = nodes.get(bytes(node_id))
        return (
            [*reconstruct_turns(node.parent_id), (node.role, node.text)] if node else []
        )

    assert {
        conv_id: reconstruct_turns(row.node_id)
        for row in trie.endings.collect()
        for conv_id in row.conv_ids
    } == conversations


@pytest.mark.parametrize("segment_turns", [1, 256])
def test_handles_edge_case_rows(spark, segment_turns):
    rows = [
        (1, 5, "user", LONG_TEXT),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 0, "user", LONG_TEXT),
    ]
    rows += [(3, 0, "a", "b c")] * 2 + [
        (4, 0, "ab", " c"),
        (None, 0, "user", "Of nobody"),
    ]
    rows += [(2**63 - 1, 0, "a", "b c"), (-(2**63), 7, "a", "b c")]
    expected = dict.fromkeys([1, 2], [("", ""), ("user", LONG_TEXT)]) | {
        3: [("a", "b c")] * 2,
        4: [("ab", " c")],
    }
    expected |= dict.fromkeys([2**63 - 1, -(2**63)], [("a", "b c")])
    nodes = build_prefix_trie(
        make_turns_df(spark, rows), segment_turns=segment_turns
    ).with_ending_digests()
    assert row_multiset(nodes.select(NODE_COLUMNS)) == reference_trie_nodes(expected)


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cba", "bac"])
        for text in texts
    ]
    nodes = build_prefix_trie(make_turns_df(spark, rows)).nodes
    assert row_multiset(nodes.select("depth", "n_convs")) == {
        (depth, 3): 1 for depth in range(4)
    }


def test_empty_input_returns_no_nodes(spark):
    assert build_trie(spark, {}).with_ending_digests().isEmpty()


def test_duplicate_conversations_are_distributed_across_shards(spark):
    greeting = [("user", "Hello there")]
    conversations = {
        n: greeting + [("assistant", "Hello" if n % 2 else f"Reply {n}")]
        for n in range(6000)
    }
    trie = build_trie(spark, conversations, shard_turns=900)
    assert row_multiset(
        trie.with_ending_digests().select(NODE_COLUMNS)
    ) == reference_trie_nodes(conversations)
    assert trie.endings.selectExpr("max(size(conv_ids))").first()[0] < 600
