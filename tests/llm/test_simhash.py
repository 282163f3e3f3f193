"""Tests for SimHash and the pigeonring search against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rosterflow.llm import jobs
from rosterflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_pairs,
)
from tests.expected import row_multiset
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_column_by_key,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles),
        strict=True,
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def reference_groups(rows) -> Counter:
    hashed_docs, groups = [
        (doc_id, reference_simhash(text)) for doc_id, text in set(rows)
    ], []
    for doc in hashed_docs:
        matching_groups = [
            group
            for group in groups
            if any((doc[1] ^ other).bit_count() <= 2 for _, other in group)
        ]
        groups = [
            *(group for group in groups if group not in matching_groups),
            sum(matching_groups, [doc]),
        ]
    min_ids = [
        min((doc_id for doc_id, _ in group if doc_id is not None), default=None)
        for group in groups
    ]
    return Counter(
        (doc_id, f"{fingerprint:016x}", min_id, doc_id == min_id)
        for group, min_id in zip(groups, min_ids, strict=True)
        for doc_id, fingerprint in group
    )


def test_job_matches_brute_force_connected_components(spark, corpus, tmp_path):
    words = [f"word{n}" for n in range(1100)]
    sliding_window_rows = [(5000 - n, " ".join(words[n : n + 900])) for n in range(120)]
    rows = [*read_column_by_key(corpus).items(), *sliding_window_rows]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = reference_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 30
    assert row_multiset(jobs.near_copies(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("distance", "bucket_members"), [(0, 256), (2, 256), (2, 24), (3, 100)]
)
def test_finds_all_pairs_in_dense_clusters_with_oversized_buckets(
    spark, distance, bucket_members
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(400)
    }
    signed_fingerprints = sorted(
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    )
    pairs_df = find_hamming_pairs(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"),
        distance,
        bucket_members,
    )
    assert set(row_multiset(pairs_df)) == {
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "ONE\tWORD"),
        (8, "four words, one tie"),
        (9, LONG_TEXT + " more"),
        (10, "ä"),
        (11, "Ä"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = reference_groups(rows)
    assert row_multiset(find_near_duplicates(docs_df)) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == Counter(
        row[:1] for row in expected if row[3]
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
