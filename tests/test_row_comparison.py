"""Test reconciliation of two versions of a table. All rows are synthetic."""

import re

from rosterflow.audits.published import compare_rows
from tests.expected import row_multiset

_SCHEMA = "file_name string, person string, value int"


def test_row_diff_reads_only_mismatched_files(spark, capsys):
    common_rows = [("sound", "a", 1), ("sound", None, None), ("stale", "a", 1)]
    stored_df = spark.createDataFrame([*common_rows, ("stale", "b", 2)], _SCHEMA)
    expected_df = spark.createDataFrame([*common_rows, ("stale", "b", 3)], _SCHEMA)
    summary_df, diff_df = compare_rows(stored_df, expected_df)
    diff_df.explain("formatted")
    assert len(re.findall(r"file_name#\d+ = stale", capsys.readouterr().out)) == 2
    assert row_multiset(summary_df) == {
        ("sound", 2, 2, 0, 0, True): 1,
        ("stale", 2, 2, 1, 1, False): 1,
    }
    assert row_multiset(diff_df) == {
        ("surplus", "stale", "b", 2, 1): 1,
        ("missing", "stale", "b", 3, 1): 1,
    }


def test_comparison_counts_duplicates_and_null_keys(spark):
    stored_df = spark.createDataFrame(
        [*[(None, None, 1)] * 3, ("gone", "a", None)], _SCHEMA
    )
    expected_df = spark.createDataFrame(
        [(None, None, 1), *[("new", "a", None)] * 2], _SCHEMA
    )
    summary_df, diff_df = compare_rows(stored_df, expected_df, "person")
    assert row_multiset(summary_df) == {
        (None, 3, 1, 0, 2, False): 1,
        ("gone", 1, 0, 0, 1, False): 1,
        ("new", 0, 2, 2, 0, False): 1,
    }
    assert row_multiset(diff_df) == {
        ("surplus", None, None, 1, 2): 1,
        ("surplus", "gone", "a", None, 1): 1,
        ("missing", "new", "a", None, 2): 1,
    }
