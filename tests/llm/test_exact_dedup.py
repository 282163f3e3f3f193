"""Test exact deduplication against its SQL definition and hand-computed examples."""

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import documents as document_helpers
from rosterflow.llm import exact_dedup, jobs
from rosterflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.expected import row_multiset
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_sql_definition,
    make_documents_df,
)


def run_exact_dedup(docs) -> dict:
    return row_multiset(find_exact_duplicates(docs, salts=2).drop("text_sha256"))


def test_job_matches_sql_definition(spark, corpus):
    actual = jobs.exact_copies(spark, corpus).toArrow()
    expected = run_sql_definition(corpus, "exact_copies")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected)


def test_handles_edge_case_rows(spark):
    similar_rows = [
        (7, " "),
        (8, "One\n word"),
        (9, "One word "),
        (None, "One word"),
        (0, LONG_TEXT),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + similar_rows)
    assert run_exact_dedup(docs) == {
        (1, 1, 2, True): 1,
        (2, 1, 2, False): 1,
        (3, 3, 2, True): 1,
        (7, 3, 2, False): 1,
        (4, 4, 3, True): 1,
        (8, 4, 3, False): 1,
        (None, 4, 3, False): 1,
        (9, 9, 1, True): 1,
        (5, 5, 2, True): 1,
        (6, 6, 1, True): 2,
        (None, None, 1, True): 1,
        (-(2**63), -(2**63), 1, True): 1,
        (0, 0, 2, True): 1,
        (2**63 - 1, 0, 2, False): 1,
    }
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and not row_multiset(
        deduplicated_df
    ) - row_multiset(docs)
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        {"id": n} for n in [1, 3, 4, 9, 5, 6, 6, None, -(2**63), 0]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda content: F.encode(F.length(content).cast("string"), "utf-8"),
    )
    docs = make_documents_df(
        spark, enumerate(["aa", "bb", "aa", "cc", "bb", "ddd", "ddd", "e"])
    )
    expected = [
        (0, 0, 2),
        (1, 1, 2),
        (2, 0, 2),
        (3, 3, 1),
        (4, 1, 2),
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 1),
    ]
    assert run_exact_dedup(docs) == {(*row, row[0] == row[1]): 1 for row in expected}


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_handles_skewed_text_distribution(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(document_helpers, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.range(0, 9000, numPartitions=7).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    assert run_exact_dedup(docs) == {
        (n, 1, 3000, n == 1) if n % 3 == 1 else (n, n, 1, True): 1 for n in range(9000)
    }


def test_empty_input_returns_no_rows(spark):
    assert run_exact_dedup(make_documents_df(spark, [])) == {}
