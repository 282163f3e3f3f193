"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import json
import random
import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterflow.llm import jobs
from rosterflow.llm.bpe import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
    encode_text,
)
from rosterflow.llm.vocabulary import Vocabulary, sufficient_lookahead
from tests.expected import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_column_by_key,
    edge_case_texts,
)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_in_chunks(vocabulary: Vocabulary, text: str, chunk_size: int) -> bytes:
    encoder = Encoder(vocabulary)
    emitted = b"".join(
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    )
    return emitted + encoder.feed("", last=True)


@pytest.fixture(scope="module")
def file_with(tokenizer):
    """Return a factory for tokenizer configs that contain only the given merges."""
    base_config = json.loads(tokenizer.to_str())
    alphabet = [token for token in base_config["model"]["vocab"] if len(token) == 1]

    def make_config(merges: list[list[str]]) -> dict:
        tokens = dict.fromkeys([*alphabet, *map("".join, merges)])
        model = base_config["model"] | {
            "vocab": {token: token_id for token_id, token in enumerate(tokens)},
            "merges": merges,
        }
        return base_config | {"model": model, "added_tokens": []}

    return make_config


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(edge_case_texts, st.sampled_from([1, 7, 50, 10_000]))
def test_chunked_encoding_matches_whole_text_encoding(
    vocabulary, ids_of, text, chunk_size
):
    assert encode_in_chunks(vocabulary, text, chunk_size) == pack_ids(ids_of(text))


def test_encoding_matches_reference_across_unicode_planes(vocabulary, ids_of):
    code_points = [
        cp
        for cp in [*range(0x3100), *range(0x3100, 0x110000, 61)]
        if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f" a{chr(cp)}'s 1{chr(cp)}" for cp in code_points)
    assert encode_text(vocabulary, text) == pack_ids(ids_of(text))


def test_long_word_is_streamed_with_bounded_buffers(vocabulary, ids_of):
    rng = random.Random(1)
    encoder = Encoder(vocabulary)
    text = ""
    emitted = b""
    for _ in range(300):
        text += (chunk := "".join(rng.choices("etaoinÃÂ", k=64)))
        emitted += encoder.feed(chunk)
        assert (
            len(encoder.unsplit) <= 3 * vocabulary.context
            and len(encoder.unmerged) <= vocabulary.window
        )
    assert emitted + encoder.feed("", last=True) == pack_ids(ids_of(text))


def test_lookahead_accounts_for_chained_merge_rules():
    # Appending "e" to "abcd" merges "de" instead of "cd", so "bc" merges instead of "ab" and "a" stays unmerged.
    assert sufficient_lookahead(["de", "cd", "bc", "ab"]) == 4
    assert sufficient_lookahead(["ab", "bc", "cd", "de"]) == 1


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merge_lists(file_with, seed):
    rng = random.Random(seed)
    tokens = list("abcd")
    merges = []
    while len(merges) < 5 + seed:
        if (
            "".join(
                pair := rng.choices(tokens, [8 ** -len(token) for token in tokens], k=2)
            )
            not in tokens
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    config = file_with(merges)
    text = "".join(rng.choices(tokens, k=4000))
    assert encode_in_chunks(Vocabulary(config), text, 11) == pack_ids(
        Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_rejects_non_streamable_tokenizer_configs(file_with):
    with pytest.raises(ValueError, match="of earlier ones"):
        Vocabulary(file_with([["ab", "c"], ["a", "b"]]))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(file_with([]) | {"normalizer": {"type": "NFC"}})


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(90, 260) | st.integers(50_000, 50_300)))
def test_incremental_decoding_matches_full_decoding(vocabulary, tokenizer, ids):
    decoder, text = Decoder(vocabulary), ""
    for token_id in ids:
        text += decoder.feed(pack_ids([token_id]))
        assert len(decoder.pending) <= 3
    assert text + decoder.feed(b"", last=True) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, vocabulary, ids_of, rows):
    encoded_df = encode_documents(make_documents_df(spark, rows), vocabulary)
    decoded_df = decode_documents(
        encoded_df, vocabulary, keep=["doc_id", "ids", "n_tokens"]
    )
    expected_rows = [
        (doc_id, pack_ids(ids := ids_of(text)), len(ids), text or "")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, decoded_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_null_ids_decode_to_empty_string(spark, vocabulary):
    assert row_multiset(
        decode_documents(spark.sql("SELECT 1 doc_id, binary(NULL) ids"), vocabulary)
    ) == {(1, ""): 1}


def test_round_trip_job_hashes_ids_and_decoded_texts(spark, corpus, ids_of):
    assert row_multiset(jobs.token_round_trip(spark, corpus)) == {
        (
            doc_id,
            len(ids := ids_of(text)),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ): 1
        for doc_id, text in read_column_by_key(corpus).items()
    }
