"""Query plan tests for scalability: texts are scanned once in place, and only narrow rows are shuffled."""

import re

import pytest

from rosterflow.llm import jobs
from rosterflow.llm.exact_dedup import drop_exact_duplicates
from rosterflow.llm.fingerprints import build_merkle_trees
from rosterflow.llm.line_dedup import LineIndex
from tests.expected import row_multiset
from tests.llm.samples import make_documents_df
from tests.settings import settings_of


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [jobs.token_round_trip, lambda *args: build_merkle_trees(jobs.read_table(*args))],
)
def test_per_document_jobs_read_two_columns_without_shuffle(spark, corpus, capsys, job):
    plan = get_query_plan(job(spark, corpus), capsys)
    assert (
        re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
        and "Exchange" not in plan
    )


def test_line_shared_by_all_documents_does_not_skew_partitions(spark):
    boilerplate = "A made-up notice on every page"
    docs_df = make_documents_df(
        spark, [(n, f"{boilerplate}\nPage {n}\n{boilerplate}") for n in range(3000)]
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_of(spark, large_table_conf):
        dropped_lines_df = LineIndex.empty(spark).insert(docs_df).losses(docs_df)
        assert row_multiset(
            dropped_lines_df.selectExpr("string(lines)", "n_docs", "keeper")
        ) == {("[0, 2]", 3000, 2999): 2999}
        assert (
            max(
                row_multiset(
                    dropped_lines_df.selectExpr("spark_partition_id()")
                ).values()
            )
            < 1500
        )


def test_line_dedup_runs_map_side_or_shuffles_only_matching_texts(
    spark, corpus, capsys
):
    docs_df = jobs.read_table(spark, corpus)
    index = LineIndex.empty(spark).insert(docs_df)
    map_side_df = index.dedup(docs_df)
    joined_df = index.dedup(docs_df, broadcast_bytes=16 * index.n_repeated)
    assert "Exchange" not in get_query_plan(map_side_df, capsys)
    assert re.search(
        r"\A== Physical Plan ==\nAdaptiveSparkPlan.*\n(.*Project.*\n)*.*Union",
        get_query_plan(joined_df, capsys),
    )
    assert row_multiset(joined_df) == row_multiset(map_side_df)


def test_exact_dedup_with_few_duplicates_does_not_shuffle_texts(spark, corpus, capsys):
    assert "partitioning" not in get_query_plan(
        drop_exact_duplicates(jobs.read_table(spark, corpus)), capsys
    )
