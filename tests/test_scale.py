"""Scalability tests: scan pruning, broadcast size checks and skew handling."""

import re
from itertools import groupby

import pytest

from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.registry import JOBS
from rosterflow.sources import scratch
from tests.expected import row_multiset
from tests.made_up import Q4
from tests.settings import planning_for_large_tables


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def nothing_is_small(spark):
    with planning_for_large_tables(spark):
        yield


def test_narrow_jobs_prune_columns_and_push_down_file_name_filter(
    spark, sources, capsys
):
    plan = get_query_plan(JOBS["person_months"](spark, sources["realistic"]), capsys)
    assert re.search(r"PushedFilters: .*In\(file_name", plan)
    assert "ReadSchema: struct<bene_mbi_id:string,file_name:string>" in plan
    assert "hcc_col" not in plan


def test_skew_join_does_not_shuffle_hot_key_rows(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 1 << 20)
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, -1, id % 999) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = skew_join_by_count(skewed_df, counts_df, ["key"], "count")
    assert row_multiset(joined_df) == row_multiset(skewed_df.join(counts_df, "key"))
    assert (
        max(row_multiset(joined_df.selectExpr("spark_partition_id()")).values()) < 1000
    )
