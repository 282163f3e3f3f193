"""Test batch encoding against the tokenizers library."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import batch_encoding
from rosterflow.llm.batch_encoding import BatchEncoder
from tests.llm.samples import EDGE_CASE_ROWS, read_column_by_key, edge_case_texts


@pytest.fixture(scope="module")
def encoder(vocabulary) -> BatchEncoder:
    return BatchEncoder(vocabulary)


def encode_texts(encoder: BatchEncoder, texts: list[str]) -> list[list[int]]:
    batch = encoder.encode(texts)
    return [
        batch.ids[start:end].tolist()
        for start, end in pairwise(batch.first_id[batch.first_pre_token])
    ]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(edge_case_texts, max_size=4))
def test_ids_and_pre_tokens_match_per_text_encoding(encoder, vocabulary, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))
    pre_tokens = [
        "".join(texts)[start:end]
        for start, end in pairwise(encoder.encode(texts).first_char)
    ]
    assert pre_tokens == [
        pre_token for text in texts for pre_token in vocabulary.split(text)
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["", ""],
        ["it'", "s", "we'l", "l", "'"],
        ["blank ", "word", "lines\n\n", "word"],
        ["<|endof", "text|>", "  <|endoftext|>'s"],
        ["a" * size for size in range(20, 28)]
        + ["\0" * size for size in range(20, 28)],
        [text or "" for _, text in EDGE_CASE_ROWS],
    ],
)
def test_encoding_is_independent_of_adjacent_texts_and_previous_batches(
    encoder, ids_of, texts
):
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == list(map(ids_of, texts))
    )


def test_frequent_cache_eviction_does_not_change_ids(
    vocabulary, ids_of, corpus, monkeypatch
):
    monkeypatch.setattr(batch_encoding, "_CACHE_BITS", 6)
    small_cache_encoder = BatchEncoder(vocabulary)
    texts = [text or "" for text in read_column_by_key(corpus).values()]
    for start in range(0, len(texts), 100):
        assert encode_texts(small_cache_encoder, texts[start : start + 100]) == list(
            map(ids_of, texts[start : start + 100])
        )
