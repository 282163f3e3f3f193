"""Near-duplicate detection using 64-bit SimHash and the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints into a ring of m segments. If they differ in at most d bits, there is a starting segment from
which every chain of l consecutive segments differs in at most l * d / m bits. The first segments of such a chain
must match exactly, so they serve as a join key. Longer chains prune the candidate pairs, and the full Hamming
distance is checked last. The search has no false negatives, and identical fingerprints are deduplicated first.
"""

from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterflow.llm.batches import map_rows
from rosterflow.llm.documents import filter_kept_documents, text_key, whole_text
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.sources.scratch import write_scratch_table

_FINGERPRINT_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
_MAX_BUCKET_SIZE = 256


def _simhash(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[n:] for n in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += (
            np.unpackbits(hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _chain_masks_sql(free_mask: int, num_segments: int) -> str:
    """Build SQL for the ring over ``free_mask``: for each start, the bitmasks of its chains of 1, 2, ... segments."""
    bits = [
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(_FINGERPRINT_BITS)
        if free_mask >> bit & 1
    ]
    segment_masks = [
        sum(bits[len(bits) * n // num_segments : len(bits) * (n + 1) // num_segments])
        for n in range(num_segments)
    ]
    chains = (
        ", ".join(
            f"{mask}L"
            for mask in accumulate(segment_masks[start:] + segment_masks[:start])
        )
        for start in range(num_segments)
    )
    return f"array({', '.join(f'array({chain})' for chain in chains)})"


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = _MAX_BUCKET_SIZE
) -> DataFrame:
    """Return pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance``. Pairs may be duplicated.

    Buckets larger than ``max_bucket_size`` are split before the self-join. Their members share the join key and can
    only differ in the remaining bits, so a new ring is built over those bits. This bounds the work per bucket,
    both for dense clusters of near-duplicates and for corpora so large that every bucket is full.
    """
    num_segments = 2 * max_distance + 1
    chain_thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    num_key_segments = chain_thresholds.count(0)
    chain_filters = [
        f"bit_count((a ^ b) & chain[{n}]) <= {chain_thresholds[n]}"
        for n in range(num_key_segments, num_segments - 1)
    ]
    match_condition = " AND ".join(
        ["a < b", *chain_filters, f"bit_count(a ^ b) <= {max_distance}"]
    )

    pair_dfs, pending, free_masks = (
        [],
        fingerprints.selectExpr("fingerprint", "-1L AS free"),
        [-1],
    )
    while free_masks:
        when_clauses = " ".join(
            f"WHEN {free_mask}L THEN {_chain_masks_sql(free_mask, num_segments)}"
            for free_mask in free_masks
        )
        bucketed = (
            pending.selectExpr("*", f"explode(CASE free {when_clauses} END) AS chain")
            .withColumn("free", F.expr(f"free & ~chain[{num_key_segments - 1}]"))
            .withColumn("bucket", F.expr("xxhash64(chain, fingerprint & ~free)"))
        )
        bucket_sizes = write_scratch_table(
            aggregate_by_keys(bucketed, ["bucket"], size="count(*)").filter("size > 1")
        )
        needs_split = F.expr(
            f"size > {max_bucket_size} AND bit_count(free) >= {num_segments}"
        )
        members = write_scratch_table(
            skew_join_by_count(bucketed, bucket_sizes, ["bucket"], "size").withColumn(
                "crowded", needs_split
            )
        )

        left = members.filter("NOT crowded").selectExpr(
            "bucket", "chain", "fingerprint AS a"
        )
        pair_dfs.append(
            left.join(left.selectExpr("bucket", "a AS b"), "bucket")
            .filter(match_condition)
            .select("a", "b")
        )
        pending = members.filter("crowded").select("fingerprint", "free").distinct()
        free_masks = members.filter("crowded").agg(F.collect_set("free")).first()[0]
    return union_all(pair_dfs)


def _assign_duplicate_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    key_columns = ["doc_id", "text_key"]
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    fingerprinted = map_rows(
        texts,
        lambda text: [_simhash(text, shingle_words)],
        [whole_text()],
        "fingerprint long",
        key_columns,
    )
    distinct_docs = write_scratch_table(
        aggregate_by_keys(
            fingerprinted, [*key_columns, "fingerprint"], n_rows="count(*)"
        )
    )
    distinct_fingerprints = write_scratch_table(
        aggregate_by_keys(
            distinct_docs, ["fingerprint"], first_id="min(doc_id)", n_docs="count(*)"
        )
    )

    nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
    components = write_scratch_table(
        connected_components(
            nodes, find_hamming_pairs(distinct_fingerprints, max_distance)
        )
    )
    clusters = write_scratch_table(
        aggregate_by_keys(
            components, ["component"], smallest="min(first_id)", size="sum(n_docs)"
        ).filter("size > 1")
    )
    clustered_nodes = skew_join_by_count(components, clusters, ["component"], "size")
    cluster_lookup = write_scratch_table(
        clustered_nodes.selectExpr("node AS fingerprint", "n_docs", "smallest")
    )
    return skew_join_by_count(
        distinct_docs, cluster_lookup, ["fingerprint"], "n_docs", "left"
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(smallest, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
        "text_key",
        "n_rows",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half of the shingles, so ties give 0. A text with fewer than ``shingle_words`` words is one shingle.
    A null text, or one with no words, has fingerprint zero and is matched like any other. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Rows with the same id and text
    count as one document. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_duplicate_clusters(docs, shingle_words, max_distance).drop(
        "text_key", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all columns, for each component's representative in :func:`find_near_duplicates`."""
    return filter_kept_documents(
        docs, _assign_duplicate_clusters(docs, shingle_words, max_distance)
    )
