"""Test decontamination against its SQL definition and a brute-force sliding-window search."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from rosterflow.llm import decontamination, jobs
from rosterflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_shared_passages,
    winnow,
)
from tests.expected import row_multiset
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_benchmark_df,
    run_sql_definition,
    make_documents_df,
    reference_split_words,
)
from tests.settings import planning_for_large_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

QUESTION = "Which of the made-up rivers of Zürich runs uphill on 3 days of the week?"


def reference_contamination(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    results = Counter()
    for doc_id, text in docs:
        words, hit_positions, item_ids = reference_split_words(text), set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    hit_positions.update(range(start, end))
                    item_ids |= matched_ids - {None}
        runs = [
            [position for _, position in run]
            for _, run in groupby(
                enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        spans = tuple((run[0], len(run)) for run in runs)
        results[
            doc_id, len(words), len(hit_positions), spans, tuple(sorted(item_ids))
        ] += 1
    return results


def run_decontamination(
    spark, docs: list[tuple], items: list[tuple], **options
) -> Counter:
    rows = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), **options
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids)) for row in rows
    )


def random_docs_and_items(
    seed: int, words: str, min_item_length: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate items and documents that mix item fragments with noise. A small vocabulary makes hash ties common."""
    rng = random.Random(seed)
    items = [rng.choices(words, k=length) for length in range(min_item_length, 30)]

    def sample_fragment() -> list[str]:
        return rng.choice(items)[rng.choice([0, 0, 1, 5]) :][
            : rng.randrange(25)
        ] + rng.choices(words, k=2)

    docs = [
        (n, " ".join(word for _ in range(n % 5) for word in sample_fragment()))
        for n in range(150)
    ]
    return docs, [(n, ", ".join(item).upper()) for n, item in enumerate(items)]


def test_job_matches_sql_definition(spark, corpus):
    actual = jobs.benchmark_overlap(spark, corpus).toArrow()
    expected = run_sql_definition(corpus, "benchmark_overlap")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected) and set(
        actual["contaminated"].to_pylist()
    ) == {True, False}


@pytest.mark.parametrize(("k", "width"), [(1, 1), (2, 4), (6, 5)])
def test_winnow_selects_rightmost_minimum_hash_per_window(spark, k, width):
    words = random.Random(k).choices("abc", k=300) + ["a"] * 20
    kgrams_df = spark.createDataFrame(
        [(words[n : n + k],) for n in range(len(words) - k + 1)], "gram array<string>"
    )
    hashes = [value for (value,) in kgrams_df.selectExpr("xxhash64(gram)").collect()]
    fingerprints = winnow(
        spark.createDataFrame([(words,)], "words array<string>"), {k: width}
    ).collect()
    assert sorted(
        (start, row.position)
        for row in fingerprints
        for start in range(row.first, row.last + 1)
    ) == [
        (start, min(range(start, start + width), key=lambda n: (hashes[n], -n)))
        for start in range(len(hashes) - width + 1)
    ]
    assert len(fingerprints) <= 2.6 / (width + 1) * len(hashes)


@pytest.mark.parametrize(
    ("words", "shortest_item", "window", "k"),
    [
        ("ab", 10, 10, 6),
        ("abcdefghijklmnopq", 1, 10, 6),
        ("abc", 7, 10, 3),
        ("abcdef", 3, 5, 5),
        ("abcd", 13, 13, 1),
    ],
)
def test_finds_all_window_matches_without_false_positives(
    spark, words, shortest_item, window, k
):
    docs, items = random_docs_and_items(window + k, words, shortest_item)
    assert run_decontamination(
        spark, docs, items, window=window, k=k
    ) == reference_contamination(docs, items, window)


def test_match_requires_at_least_ten_shared_words(spark):
    words = reference_split_words(QUESTION)
    docs = [(n, f"So: {'--'.join(words[2 : 2 + n])}! Or not.") for n in (9, 10, 12)] + [
        (0, QUESTION.upper())
    ]
    passages = find_shared_passages(
        make_documents_df(spark, docs), make_benchmark_df(spark, [(7, QUESTION)])
    )
    assert row_multiset(passages) == {(10, 7, 1, 10): 1, (12, 7, 1, 12): 1}


def test_finds_no_matches_without_document_fingerprints(spark, monkeypatch):
    def winnow_items_only(texts, widths):
        return winnow(texts, widths).where(str("item_id" in texts.columns))

    monkeypatch.setattr(decontamination, "winnow", winnow_items_only)
    assert run_decontamination(spark, [(1, QUESTION)], [(7, QUESTION)]) == {
        (1, 16, 0, (), ()): 1
    }


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "WORD"),
        (3, "two texts"),
        (4, "a row"),
        (4, "a row"),
    ]
    items += [(None, "hard space a nul"), (None, "ÄÖÜ"), (5, "äöü")]
    items += [(6, LONG_TEXT[5000:90_000]), (10, LONG_TEXT[-200:])]
    assert run_decontamination(spark, EDGE_CASE_ROWS, items) == reference_contamination(
        EDGE_CASE_ROWS, items
    )
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == Counter(
        [*EDGE_CASE_ROWS[:3], (6, "The second text of that very id.")]
    )


def test_handles_empty_inputs(spark):
    assert run_decontamination(spark, [], [(1, QUESTION)]) == {}
    assert run_decontamination(spark, [(1, QUESTION)], []) == {(1, 16, 0, (), ()): 1}


def test_rejects_k_larger_than_window(spark):
    with pytest.raises(ValueError, match="no more than a window"):
        run_decontamination(spark, [], [], window=4, k=5)


def test_matches_reference_without_broadcast_join(spark):
    docs, items = random_docs_and_items(1, "abcde", 4)
    with planning_for_large_tables(spark):
        assert run_decontamination(spark, docs, items) == reference_contamination(
            docs, items
        )


def test_common_prefix_does_not_cause_join_explosion(spark):
    common_prefix = "which of the following made up statements is true "
    items = spark.range(30_000).selectExpr(
        "id AS item_id", f"'{common_prefix}' || id AS text"
    )
    docs = spark.range(0, 90_000, 3).selectExpr(
        "id AS doc_id", f"'{common_prefix}' || id AS text"
    )
    contaminated_df = find_contamination(docs, items).where("n_hit > 0")
    assert row_multiset(
        contaminated_df.selectExpr("n_hit", "item_ids = array(doc_id)")
    ) == {(10, True): 10_000}


def test_plan_has_no_python_udfs_or_text_shuffles(spark, corpus, capsys):
    jobs.benchmark_overlap(spark, corpus).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search(
        r"Python|Arrow|Pandas|NestedLoop|\) Exchange\nInput.*\b(text|words|context|passage)#",
        plan,
    )
