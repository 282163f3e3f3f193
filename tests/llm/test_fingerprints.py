"""Test Merkle tree diffs against a direct comparison of two texts' paragraphs and sentences."""

import random
from collections import Counter

import pytest

from rosterflow.llm.fingerprints import compare_texts, compare_trees, build_merkle_trees
from rosterflow.llm.neighbours import with_next_text
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, old string, new string",
    )
    trees = build_merkle_trees(pairs_df, old="old", new="new")
    return sorted(
        compare_trees(trees, "old", ["doc_id", "old", "new"], change="new").collect()
    )


def test_locates_edit_and_preserves_other_section_digests(spark):
    lines = LONG_TEXT.split("\n")
    new = "\n".join(
        [
            *lines[:100],
            "A new paragraph, ünd",
            "another",
            *lines[100:4000],
            *lines[4001:],
        ]
    )
    (row,) = compare_text_pairs(spark, [(LONG_TEXT, new)])
    assert [
        LONG_TEXT[start : start + length] for start, length in row.change.removed
    ] == [lines[4000]]
    assert [new[start : start + length] for start, length in row.change.added] == [
        "A new paragraph, ünd\nanother"
    ]
    old_digests, new_digests = (
        {section.digest for section in tree.sections} for tree in (row.old, row.new)
    )
    assert len(old_digests) > 1000 and len(old_digests - new_digests) <= 3


def test_root_hashes_and_similarity_match_paragraph_comparison(spark):
    rng = random.Random(5)
    paragraphs = ["", "a", "bb", "c c", "🙂", "long " * 9]
    texts = ["\n".join(rng.choices(paragraphs, k=rng.randrange(7))) for _ in range(800)]
    pairs = [
        *zip(texts, texts[1:], strict=False),
        (None, ""),
        ("a\nb", "b\na"),
        ("a", "a\n"),
        ("ab\nc", "a\nbc"),
    ]
    for pair, row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = (text or "" for text in pair)
        shared_lines = Counter(old.split("\n")) & Counter(new.split("\n"))
        expected_similarity = (
            2
            * sum(len(line) + 1 for line in shared_lines.elements())
            / (len(old) + len(new) + 2)
        )
        assert row.change.equal == (row.old.root == row.new.root) == (old == new)
        assert row.change.likeness == pytest.approx(expected_similarity)


def test_locates_edited_sentence_within_long_paragraph(spark):
    sentences = LONG_TEXT.split("\n")
    old = " ".join(sentences)
    new = " ".join([*sentences[:3000], "Is this 🙂 new?", *sentences[3001:]])
    (row,) = compare_text_pairs(spark, [(old, new)])
    assert [old[start : start + length] for start, length in row.change.removed] == [
        sentences[3000]
    ]
    assert [new[start : start + length] for start, length in row.change.added] == [
        "Is this 🙂 new?"
    ]
    assert 0.999 < row.change.likeness < 1


def test_similarity_matches_sentence_overlap_regardless_of_paragraph_breaks(spark):
    rng = random.Random(6)
    sentences = [".", "A.", "Why?", "No, 3.5 🙂!", "long " * 9 + "one."]
    samples = [rng.choices(sentences, k=rng.randrange(1, 9)) for _ in range(400)]
    texts = [
        "".join(sentence + rng.choice("  \n") for sentence in sample)[:-1]
        for sample in samples
    ]
    for n, row in enumerate(
        compare_text_pairs(spark, list(zip(texts, texts[1:], strict=False)))
    ):
        shared_chars = sum(
            len(sentence) + 1
            for sentence in (Counter(samples[n]) & Counter(samples[n + 1])).elements()
        )
        assert row.change.equal == (texts[n] == texts[n + 1])
        assert row.change.likeness == pytest.approx(
            2 * shared_chars / (len(texts[n]) + len(texts[n + 1]) + 2)
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_builds_trees_for_edge_case_rows_and_treats_null_tree_as_empty_text(
    spark, rows
):
    trees = build_merkle_trees(make_documents_df(spark, rows)).selectExpr(
        "*", "IF(false, tree, NULL) AS none"
    )
    actual = compare_trees(trees, "tree", ["doc_id", "tree"], change="none").collect()
    assert Counter((row.doc_id, row.change.equal) for row in actual) == Counter(
        (n, not text) for n, text in rows
    )
    assert len({row.tree.root for row in actual}) == len(
        {text or "" for _, text in rows}
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_compare_texts_matches_compare_trees(spark, rows):
    versions = make_documents_df(spark, rows).selectExpr(
        "doc_id", "text", "replace(text, 'word', 'term') AS revised"
    )
    trees = build_merkle_trees(versions, old="text", new="revised")
    tree_diff_df = compare_trees(trees, "old", ["doc_id", "old", "new"], change="new")
    expected_df = tree_diff_df.selectExpr(
        "doc_id", "old.root", "change", "new.root AS change_root"
    )
    assert Counter(
        compare_texts(versions, "text", change="revised").toJSON().collect()
    ) == Counter(expected_df.toJSON().collect())


def test_with_next_text_pairs_documents_across_ranges_with_skewed_text_sizes(spark):
    ids = sorted(random.Random(7).sample(range(-5000, 5000), 700), reverse=True)
    texts = [LONG_TEXT + str(n) if n % 97 == 0 else f"Text {n}" * (n % 3) for n in ids]
    result_df = with_next_text(
        make_documents_df(
            spark, [(n, text or None) for n, text in zip(ids, texts, strict=True)]
        )
    )
    assert sorted(result_df.collect(), reverse=True) == list(
        zip(ids, texts, texts[1:] + texts[:1], strict=True)
    )
