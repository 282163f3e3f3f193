"""Test importance resampling against a naive feature-counting reference implementation."""

import math
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm import bit_slices, importance, jobs
from rosterflow.llm.importance import (
    count_hashed_ngrams,
    draw,
    rank_by_importance,
    resample,
)
from tests.expected import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    make_documents_df,
    reference_split_words,
    read_column_by_key,
)
from tests.settings import planning_for_large_tables

pytestmark = pytest.mark.usefixtures("side_by_side")


def count_hashed_features(text: str | None) -> Counter:
    words = reference_split_words(text)
    ngrams = (
        " ".join(words[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    )
    return Counter(crc32(ngram.encode()) % 10_000 for ngram in ngrams)


def gumbel_noise(doc_id: int | None) -> int:
    hash_value = int(
        sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


def reference_ranking(
    docs: list[tuple], target: list[str | None], percent: int = 5, min_words: int = 20
) -> Counter:
    doc_counts = [count_hashed_features(text) for _, text in docs]
    corpus_counts = Counter()
    target_counts = Counter()
    for total, counts in [
        *((corpus_counts, counts) for counts in doc_counts),
        *((target_counts, count_hashed_features(text)) for text in target),
    ]:
        total.update(counts)
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[n] + 1) * corpus_total / ((corpus_counts[n] + 1) * target_total)
        for n in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]

    eligible, too_short = [], []
    for (doc_id, text), counts in zip(docs, doc_counts, strict=True):
        weight = sum(log_ratios[bucket] * n for bucket, n in counts.items())
        row = doc_id, counts.total(), weight, weight + gumbel_noise(doc_id)
        (
            eligible if len(reference_split_words(text)) >= min_words else too_short
        ).append(row)
    eligible.sort(key=lambda row: (-row[-1], row[0] is None, row[0]))
    sample_size = percent * len(eligible) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + too_short, 1)
    )


def test_job_matches_reference(spark, corpus):
    result_df = jobs.importance_ranks(spark, corpus)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert row_multiset(result_df) == reference_ranking(
        [*read_column_by_key(corpus).items()],
        [*read_column_by_key(corpus, "benchmark", "item_id").values()],
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2**33), st.integers(-40_000, 40_000)),
        min_size=1,
        max_size=200,
    )
)
def test_bit_plane_dot_products_and_sums_are_exact(pairs):
    counts, weights = map(np.array, zip(*pairs, strict=True))
    planes = bit_slices.to_unsigned_planes(counts)
    assert bit_slices.dot_product(planes, bit_slices.to_signed_planes(weights)) == sum(
        n * weight for n, weight in pairs
    )
    vectors = [planes] * 300 + [bit_slices.to_unsigned_planes(counts % 3)]
    assert (
        bit_slices.vector_sum(vectors, len(counts)) == 300 * counts + counts % 3
    ).all()


@pytest.mark.parametrize("stretch", [1, 7, 1 << 20])
def test_features_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(importance, "_STRETCH_BYTES", stretch)
    text = (
        "One.  Two--THREE, größer ÄÖÜ\xa0x 4_5 "
        + " " * 30
        + "anextremelylongword a b a b"
    )
    n_words, counts = count_hashed_ngrams(text.encode(), 10_000, 3)
    assert n_words == len(reference_split_words(text)) and +Counter(
        dict(enumerate(counts.tolist()))
    ) == count_hashed_features(text)


@pytest.mark.parametrize(
    "target", [["A row of a long text", None, "", "A row of a long text"], []]
)
def test_handles_edge_case_rows(spark, target):
    rows = [*EDGE_CASE_ROWS, (9, "again " * 70_000)]
    result_df = rank_by_importance(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, enumerate(target)),
        percent=80,
        min_words=3,
    )
    assert row_multiset(result_df.drop("n_words")) == reference_ranking(
        rows, target, percent=80, min_words=3
    )


def test_empty_input_returns_no_rows(spark):
    assert rank_by_importance(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "A target")])
    ).isEmpty()


def test_tied_scores_are_ranked_by_id_across_partitions(spark):
    rows = [(n, 0, 20, -gumbel_noise(n) + (n % 3 == 0)) for n in range(3000)]
    weighted_df = spark.createDataFrame(
        rows, "doc_id long, text_key long, n_words long, weight long"
    )
    expected_order = sorted(range(3000), key=lambda n: (n % 3 != 0, n))
    with planning_for_large_tables(spark):
        ranks = dict(draw(weighted_df, percent=50).select("doc_id", "rank").collect())
    assert ranks == dict.fromkeys(expected_order) | {
        n: rank for rank, n in enumerate(expected_order[:1500], 1)
    }


def test_resample_selects_documents_similar_to_target(spark):
    rng = random.Random(3)

    def generate_text(topic: str) -> str:
        return " ".join(f"{topic}{rng.randrange(25)}" for _ in range(40))

    docs = make_documents_df(
        spark,
        [
            (n, generate_text(topic), topic)
            for n, topic in enumerate(["law", "sea", "art", "oak"] * 50)
        ],
    )
    sampled_df = resample(
        docs,
        make_benchmark_df(spark, [(n, generate_text("sea")) for n in range(80)]),
        percent=20,
    )
    assert sampled_df.columns == docs.columns and row_multiset(
        sampled_df.select("source")
    ) == {("sea",): 40}
