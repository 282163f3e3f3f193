"""Test sequence packing against the tokenizers library and a sequential deficit round-robin scheduler."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterflow.llm import jobs
from rosterflow.llm.packing import (
    CREDITS_PER_TOKEN,
    RoundRobin,
    assemble_sequences,
    pack_documents,
)
from tests.expected import row_multiset
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, read_column_by_key

pytestmark = pytest.mark.usefixtures("side_by_side")

MIXED_SOURCE_ROWS = [
    (
        n,
        f"text number {n} " * (5 + n % 40),
        ["web", "web", "books", "code", None][n % 5],
    )
    for n in range(300)
]


def assert_contiguous_packing(pieces: list, window: int):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


@pytest.mark.parametrize("grain", [1, 8, 100])
def test_closed_form_schedule_matches_sequential_scheduler(grain):
    sizes = [0, 5003, 17, 900, 2500]
    schedule = RoundRobin.plan(sizes, [0, 0.3, 0.2, 0.01, 0.49], 64, grain)
    deficits, remaining, stream = list(schedule.opening_deficits), list(sizes), []
    while any(remaining):
        for queue, quantum in enumerate(schedule.quanta):
            n_grains, deficits[queue] = divmod(
                deficits[queue] + quantum, grain * CREDITS_PER_TOKEN
            )
            stream += [queue] * (served := min(n_grains * grain, remaining[queue]))
            remaining[queue] -= served
    for queue, size in enumerate(sizes):
        queues = np.full(size, queue)
        tokens = np.arange(size)
        positions = tokens + schedule.served_by_others(
            queues, schedule.round_of(queues, tokens // grain)
        )
        assert positions.tolist() == [
            position for position, owner in enumerate(stream) if owner == queue
        ]


def test_packs_every_corpus_token_exactly_once_without_gaps(spark, corpus, ids_of):
    pieces = jobs.packed_pieces(spark, corpus).collect()
    assert_contiguous_packing(pieces, 1024)
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in read_column_by_key(corpus).items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_windows_match_target_mixture_regardless_of_partitioning(spark, vocabulary):
    mixture = {"books": 0.5, "code": 0.2, "absent": 1e-6}
    docs = make_documents_df(spark, MIXED_SOURCE_ROWS)
    pieces = pack_documents(docs, vocabulary, 128, mixture, grain=1).collect()
    assert_contiguous_packing(pieces, 128)
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    windows_with_books = [
        windows[sequence_id]
        for sequence_id in sorted(windows)
        if windows[sequence_id]["books"]
    ][:-2]
    assert len(windows_with_books) > 50
    assert all(
        abs(window["books"] - 64) <= 3 and abs(window["code"] - 25.6) <= 3
        for window in windows_with_books
    )
    # Deficits carry over, so per-window errors do not accumulate.
    assert (
        abs(
            sum(window["code"] for window in windows_with_books)
            - 25.6 * len(windows_with_books)
        )
        <= 3
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.enabled", False)
    repacked_df = pack_documents(
        make_documents_df(other_session, MIXED_SOURCE_ROWS[::-1]),
        vocabulary,
        128,
        mixture,
        grain=1,
    )
    assert row_multiset(repacked_df) == Counter(map(tuple, pieces))


@pytest.mark.parametrize("sources", [100, 1000, 1500])
def test_cumulative_shares_stay_proportional_with_many_sources(
    spark, vocabulary, sources
):
    rows = [
        (n, " word" * (99 + 100 * (n % sources % 3)), f"source {n % sources}")
        for n in range(3000)
    ]
    pieces = (
        pack_documents(make_documents_df(spark, rows), vocabulary)
        .drop("ids")
        .toPandas()
    )
    assert_contiguous_packing(pieces.itertuples(), 1024)
    cumulative_tokens = (
        pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .cumsum()
        .to_numpy()
    )
    expected = np.outer(
        cumulative_tokens.sum(axis=1),
        cumulative_tokens[-1] / cumulative_tokens[-1].sum(),
    )
    assert (
        cumulative_tokens.shape[1] == sources
        and np.abs(cumulative_tokens - expected).max() <= 3 * 8
    )


def test_assembly_preserves_edge_case_rows_and_pads_only_last_sequence(
    spark, vocabulary, ids_of
):
    rows = EDGE_CASE_ROWS + MIXED_SOURCE_ROWS[:20]
    pieces = pack_documents(
        make_documents_df(spark, rows),
        vocabulary,
        window=1000,
        end_id=70_000,
        fan_out=2,
    )
    sequences = (
        assemble_sequences(pieces, window=1000, pad_id=80_000)
        .orderBy("sequence_id")
        .collect()
    )
    stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    expected = [token for _, text, *_ in rows for token in [*ids_of(text), 70_000]]
    assert sum(row.n_tokens for row in sequences) == len(expected)
    assert Counter(stream[: len(expected)]) == Counter(expected)
    assert stream[len(expected) :] == [80_000] * (-len(expected) % 1000)
    for piece in pieces.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_empty_input_returns_no_pieces_and_invalid_mixture_raises(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="at most 1"):
        pack_documents(
            make_documents_df(spark, []), vocabulary, mixture={"web": 0.7, "books": 0.7}
        )


def test_packs_multi_megabyte_document_without_truncation(spark, vocabulary, ids_of):
    repeats = 200_000
    expected_ids = np.array(ids_of(" Long größe, once again.") * repeats + [0], "<u4")
    pieces = pack_documents(
        make_documents_df(spark, [(1, " Long größe, once again." * repeats)]),
        vocabulary,
    ).collect()
    assert (
        b"".join(piece.ids for piece in sorted(pieces, key=lambda piece: piece.start))
        == expected_ids.tobytes()
    )
