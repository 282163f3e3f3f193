"""Tests for incrementally updated token counts against fully re-encoding the edited texts."""

import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings

from rosterflow.llm import token_counts
from rosterflow.llm.token_counts import apply_edits, count_tokens
from tests.expected import row_multiset
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    edge_case_texts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

_EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
_TEXT_FRAGMENTS = [
    *"ab1é'! \n🙂",
    "'ll",
    "l",
    " the",
    "   ",
    "\n\n",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "x" * 70,
    "",
]


def edited(text: str, edits: list[tuple]) -> str:
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def test_counts_and_trees_are_correct_after_two_batches_of_random_edits(
    spark, vocabulary, ids_of
):
    rng = random.Random(3)

    def random_text() -> str:
        return "".join(
            rng.choices(_TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 30, 400]))
        )

    def random_edits(text_length: int) -> list[tuple]:
        return [
            (
                rng.randint(0, text_length + 2),
                rng.choice([0, 1, 5, 90, 9999]),
                random_text(),
            )
            for _ in range(4)
        ]

    rows = [
        (n, text := random_text(), random_edits(len(text)), random_edits(len(text)))
        for n in range(1500)
    ]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, edits {_EDITS_SCHEMA}, later {_EDITS_SCHEMA}"
    )
    first_batch_df = apply_edits(
        count_tokens(docs_df, vocabulary, ["doc_id", "edits", "later"]),
        vocabulary,
        ["doc_id", "later"],
    )
    actual_rows = apply_edits(
        first_batch_df.withColumnRenamed("later", "edits"), vocabulary
    ).collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        _, text, first_edits, second_edits = rows[row.doc_id]
        assert row.text == edited(text, first_edits + second_edits)
        assert (row.n_tokens, row.tree.chars[1]) == (
            len(ids_of(row.text)),
            len(row.text),
        )
        for sums in row.tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_small_edit_reencodes_few_chars_and_invalid_edits_are_clipped(
    spark, vocabulary, ids_of
):
    rows = [
        (LONG_TEXT, [(150_000, 3, "'s new")]),
        ("abc", None),
        ("abc", [None, (-5, 1, None), (9, None, "!")]),
    ]
    counts_df = count_tokens(
        spark.createDataFrame(rows, f"text string, edits {_EDITS_SCHEMA}"),
        vocabulary,
        ["edits"],
    )
    long_row, unedited_row, clipped_row = apply_edits(
        counts_df, vocabulary, keep=[]
    ).collect()
    assert (
        long_row.n_tokens == len(ids_of(long_row.text))
        and 0 < long_row.reencoded_chars < 300
    )
    assert (unedited_row.text, unedited_row.reencoded_chars, clipped_row.text) == (
        "abc",
        0,
        "bc!",
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_rows(spark, vocabulary, ids_of, rows):
    counts_df = count_tokens(make_documents_df(spark, rows), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert row_multiset(counts_df) == row_multiset(
        {"id": doc_id, "n": len(ids_of(text))} for doc_id, text in rows
    )


def test_stored_trees_join_to_edits_with_unknown_and_duplicate_ids(
    spark, vocabulary, ids_of, tmp_path
):
    count_tokens(
        make_documents_df(spark, [(1, "One text"), (2, "Left alone")]), vocabulary
    ).write.parquet(f"{tmp_path}/trees")
    edit_rows = [
        (1, [(3, 0, " more")]),
        (1, [(0, 3, "No")]),
        (7, [(0, 0, "A new one")]),
        (None, []),
    ]
    edits_df = spark.createDataFrame(edit_rows, f"doc_id long, edits {_EDITS_SCHEMA}")
    joined_df = spark.read.parquet(f"{tmp_path}/trees").join(edits_df, "doc_id", "full")
    expected = [
        (1, "One more text"),
        (1, "No text"),
        (2, "Left alone"),
        (7, "A new one"),
        (None, ""),
    ]
    actual_df = apply_edits(joined_df, vocabulary).select("doc_id", "text", "n_tokens")
    assert row_multiset(actual_df) == {
        (doc_id, text, len(ids_of(text))): 1 for doc_id, text in expected
    }
    assert apply_edits(joined_df.limit(0), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="Cannot keep n_tokens"):
        apply_edits(joined_df, vocabulary, keep=["doc_id", "N_Tokens"])


@settings(deadline=None)
@given(text=edge_case_texts)
def test_token_count_is_independent_of_chunk_size(vocabulary, ids_of, text):
    with patch.object(token_counts, "_PIECE_CHARS", 7):
        tree = token_counts._build_tree_incrementally(vocabulary, text)
    assert (tree.chars[1], tree.tokens[1]) == (len(text), len(ids_of(text)))


def test_counts_and_edits_multi_megabyte_text(spark, vocabulary, ids_of):
    docs_df = spark.createDataFrame(
        [(LONG_TEXT * 5, [(1 << 20, 9, "!")])], f"text string, edits {_EDITS_SCHEMA}"
    )
    (row,) = apply_edits(
        count_tokens(docs_df, vocabulary, ["edits"]), vocabulary, keep=[]
    ).collect()
    assert row.n_tokens == len(ids_of(row.text)) and row.reencoded_chars < 300
