"""Test incremental inserts and deletes on the line index against a full deduplication from scratch."""

import random
from collections import Counter, defaultdict

import pytest

from rosterflow.llm import jobs
from rosterflow.llm.cuckoo import CuckooFilter
from rosterflow.llm.line_dedup import LineIndex
from tests.expected import row_multiset
from tests.llm.samples import EDGE_CASE_ROWS, run_sql_definition, make_documents_df

pytestmark = pytest.mark.usefixtures("side_by_side")

COPYRIGHT_NOTICE = "All rights reserved by nobody at all."


def reference_line_dedup(rows: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return "".join(
            char.lower() if char.isascii() else char
            for char in line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def assert_index_matches(spark, index: LineIndex, rows: list[tuple]):
    assert row_multiset(
        index.dedup(make_documents_df(spark, rows))
    ) == reference_line_dedup(rows)
    occupied_slots = sum(
        slot != 0
        for row in index.filters.collect()
        for slot in memoryview(row.slots).cast("H")
    )
    assert occupied_slots == index.counts.filter("n_docs >= 3").count()


def test_job_matches_sql_definition(spark, corpus):
    actual = jobs.repeated_lines(spark, corpus).toArrow()
    expected = run_sql_definition(corpus, "repeated_lines")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected)


def test_index_stays_consistent_after_inserts_deletes_and_upserts(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, "\n".join(f"{COPYRIGHT_NOTICE} {rng.randrange(150)}" for _ in range(6)))
        for n in range(80)
    ]
    initial_index = LineIndex.empty(spark, keys_per_shard=8).insert(
        make_documents_df(spark, rows[:30])
    )
    after_insert = initial_index.insert(make_documents_df(spark, rows[30:]))
    assert after_insert.shards > initial_index.shards
    assert_index_matches(spark, after_insert, rows)

    after_insert.save(str(tmp_path / "index"))
    after_delete = LineIndex.load(spark, str(tmp_path / "index")).delete(
        spark.range(30, 999).toDF("doc_id")
    )
    assert_index_matches(spark, after_delete, rows[:30])
    assert row_multiset(after_delete.counts) == row_multiset(initial_index.counts)

    updated_rows = [(n, rows[79][1]) for n in range(3)]
    assert_index_matches(
        spark,
        after_delete.insert(make_documents_df(spark, updated_rows)),
        updated_rows + rows[3:30],
    )


def test_single_document_change_rewrites_only_affected_partition(spark):
    def list_partition_dirs(index: LineIndex) -> list[set[str]]:
        return [
            set(table.folders())
            for table in (index.reference_table, index.count_table, index.filter_table)
        ]

    rows = [(n, f"{COPYRIGHT_NOTICE} {n % 100}") for n in range(300)]
    initial_index = LineIndex.empty(spark, keys_per_shard=8, parts=8).insert(
        make_documents_df(spark, rows)
    )
    after_delete = initial_index.delete(spark.range(299, 300).toDF("doc_id"))
    after_reinsert = after_delete.insert(make_documents_df(spark, rows[-1:]))
    for before, after in [
        (initial_index, after_delete),
        (after_delete, after_reinsert),
    ]:
        for old, new in zip(
            list_partition_dirs(before), list_partition_dirs(after), strict=True
        ):
            assert len(new - old) == 1 and len(old & new) >= 7
    assert (
        initial_index.n_repeated,
        after_delete.n_repeated,
        after_reinsert.n_repeated,
    ) == (100, 99, 100)
    assert_index_matches(spark, after_delete, rows[:-1])
    assert_index_matches(spark, after_reinsert, rows)


def test_handles_edge_case_rows_with_all_some_or_no_filters_broadcast(spark):
    lines = [
        COPYRIGHT_NOTICE,
        f" {COPYRIGHT_NOTICE.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    overlapping_rows = [
        (10, "\n".join(lines)),
        (11, "\n".join(lines[1:4])),
        (12, "\n".join(lines * 2)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *overlapping_rows,
        overlapping_rows[0],
        (None, COPYRIGHT_NOTICE),
        (9, COPYRIGHT_NOTICE),
        (13, "thrice in one document only\n" * 3),
    ]
    docs = make_documents_df(spark, rows)
    index = LineIndex.empty(spark, keys_per_shard=1).insert(docs)
    for broadcast_bytes in (0, 16, 1 << 20):
        assert row_multiset(
            index.dedup(docs, broadcast_bytes=broadcast_bytes)
        ) == reference_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert_index_matches(
        spark, LineIndex.empty(spark).insert(make_documents_df(spark, [])), []
    )


def test_cuckoo_filter_has_no_false_negatives_supports_removal_and_reports_overflow():
    rng = random.Random(4)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(30_000)]
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(hashes[:5000])))
    assert all(map(cuckoo_filter.remove, hashes[:2000])) and all(
        map(cuckoo_filter.add, hashes[5000:9000])
    )
    assert all(value in cuckoo_filter for value in hashes[2000:9000])
    assert sum(value in cuckoo_filter for value in hashes[:2000] + hashes[9000:]) < 15
    assert not all(map(cuckoo_filter.add, hashes[9000:]))
