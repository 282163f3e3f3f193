"""Tests for the quality classifier: components against reference implementations, and accuracy on held-out labels."""

import re
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm import jobs, ngrams, quality
from rosterflow.llm.ngrams import extract_ngram_features
from rosterflow.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tests.expected import row_multiset
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_column_by_key,
    edge_case_texts,
)


@pytest.fixture(scope="module")
def scores(spark, corpus) -> list:
    return jobs.quality_scores(spark, corpus).collect()


def test_held_out_documents_are_classified_accurately(scores, corpus):
    labels = read_column_by_key(corpus, "labels", value="quality")
    assert sorted(row.doc_id for row in scores) == sorted(read_column_by_key(corpus))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, scores, corpus, tmp_path):
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    labels = read_column_by_key(corpus, "labels", value="quality")
    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    docs_table = pq.read_table(
        f"{corpus}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    retrained_scores = {
        row.doc_id: row.score
        for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    }
    assert retrained_scores == pytest.approx({row.doc_id: row.score for row in scores})


def test_log_count_ratios_match_smoothed_indicator_counts(spark):
    rows = [(1, "good good text")] * 4 + [(0, "BAD text")] * 3 + [(0, "rare")]
    counts = [
        Counter(
            n
            for label, text in rows
            if label == class_label
            for n in extract_ngram_features(text)
        )
        for class_label in (0, 1)
    ]
    frequent_features = [
        feature for feature, total in (counts[0] + counts[1]).items() if total >= 3
    ]
    negative, positive = (
        np.array([count[feature] + 1 for feature in frequent_features])
        for count in counts
    )
    ratios = log_count_ratios(spark.createDataFrame(rows, "label int, text string"))
    assert ratios[frequent_features] == pytest.approx(
        np.log(positive / positive.sum() / (negative / negative.sum())), abs=1e-6
    )
    assert np.count_nonzero(ratios) == len(frequent_features)


def test_coordinate_descent_finds_maximum_margin():
    model = dual_coordinate_descent(
        [np.array([0]), np.array([1])] * 5,
        np.array([1, 0] * 5),
        np.array([2.0, -3.0]),
        10,
    )
    assert [*model.weights, model.bias] == pytest.approx([1, 1, 0], abs=0.1)


def test_cost_bounds_influence_of_mislabelled_example():
    rows = [np.array([0])] * 10 + [np.array([1])] * 10
    labels = np.array([0] + [1] * 9 + [0] * 10)
    model = dual_coordinate_descent(rows, labels, np.ones(2), cost=0.5)
    assert [model.margin(row) for row in rows[9:11]] == pytest.approx([1, -1], abs=0.15)


def test_coordinate_descent_matches_projected_gradient_optimum(monkeypatch):
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(30, size=8)) for _ in range(60)]
    ratios = rng.normal(size=30)
    labels = np.array([ratios[row].sum() + rng.normal() > 0 for row in rows], int)
    scaled_features = np.array([np.isin(np.arange(30), row) * ratios for row in rows])
    signed_features = (
        np.c_[
            scaled_features / np.linalg.norm(scaled_features, axis=1, keepdims=True),
            np.ones(60),
        ]
        * (2 * labels - 1)[:, None]
    )
    multipliers = np.zeros(60)
    for _ in range(60_000):
        multipliers = np.clip(
            multipliers
            + 0.01 * (1 - signed_features @ (multipliers @ signed_features)),
            0,
            2,
        )
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-6)
    model = dual_coordinate_descent(rows, labels, ratios, cost=2)
    assert [*model.weights, model.bias] == pytest.approx(
        multipliers @ signed_features, abs=0.01
    )

    monkeypatch.setattr(quality, "_MOST_EPOCHS", 3)
    with pytest.raises(ArithmeticError, match="not settled"):
        dual_coordinate_descent(rows, labels, ratios, cost=2)


def reference_indicators(text: str) -> list[int]:
    matches = re.findall(
        rb"([0-9A-Za-z\x80-\xff]+)|(\n+|[^0-9A-Za-z\x80-\xff\s]+)",
        b"\n" + text.encode(),
    )
    tokens, shapes, features = [], [], set()
    for word, non_word in matches:
        token = (
            sum(
                int(ngrams._TABULATION_TABLE[n % 16 * 256 + byte])
                for n, byte in enumerate(word or non_word)
            )
            % 2**64
        )
        char_class_bits = sum(
            bit
            for bit, pattern in {1: b"[a-z]", 2: b"[A-Z]", 4: b"[0-9]"}.items()
            if re.search(pattern, word)
        )
        word_shape = (
            1
            + char_class_bits
            + 8 * sum(len(word) >= threshold for threshold in (2, 4, 7, 13, 25))
        )
        repeat_bits = 64 * (tokens[-1:] == [token]) + 128 * (tokens[-2:-1] == [token])
        shapes.append(word_shape + repeat_bits if word else 2**64 - 1 - token)
        tokens.append(token)
    for items, max_ngram_size in [(tokens, 2), (shapes, 3)]:
        for start in range(len(items)):
            ngram_hash = 0
            for item in items[start : start + max_ngram_size]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 29) + item)
                    * int(ngrams._HASH_MULTIPLIER)
                    % 2**64
                )
                features.add(ngram_hash >> 46)
    return sorted(features)


@given(edge_case_texts, st.sampled_from([1, 2, 5, 1 << 20]))
def test_features_match_reference_for_any_chunk_size(text, chunk_size):
    with patch.object(ngrams, "_STRETCH", chunk_size):
        assert extract_ngram_features(
            text[:300] + " So so SO."
        ).tolist() == reference_indicators(text[:300] + " So so SO.")


def test_chunked_and_unchunked_features_match_for_multi_megabyte_text():
    chunked_features = extract_ngram_features(text := LONG_TEXT * 11)
    with patch.object(ngrams, "_STRETCH", 1 << 30):
        assert (
            len(text) > 3 << 20
            and chunked_features.tolist() == extract_ngram_features(text).tolist()
        )


def test_long_text_is_not_truncated():
    assert set(extract_ngram_features("word " * 500_000 + "last")) > set(
        extract_ngram_features("word " * 500_000)
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0), (4, 1), (4, 0), (5, 1), (6, None), (None, 1), (2**63 - 1, 1), (9, 7)],
    ],
)
def test_scores_every_row_with_edge_case_rows_and_labels(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, label int")
    )
    assert row_multiset(score_quality(docs_df, model)) == Counter(
        (doc_id, model.score(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert 0 <= model.score("") <= 1 and (
        labels or model.score("anything") == pytest.approx(0.73, abs=0.01)
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []
