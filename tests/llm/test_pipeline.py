"""Tests for the pipeline stages, each run on the previous stage's output. The injected texts are synthetic."""

import pytest

import corpus_pipeline
from rosterflow.llm import jobs
from rosterflow.sources.scratch import write_scratch_table
from tests.expected import row_multiset
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, read_column_by_key

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_each_stage_removes_its_injected_document(spark, corpus, ids_of):
    texts = read_column_by_key(corpus)
    quality_labels = read_column_by_key(corpus, "labels", value="quality")
    toxic_labels = read_column_by_key(corpus, "labels", value="toxic")
    clean_texts = sorted(
        {
            texts[doc_id]
            for doc_id in quality_labels
            if quality_labels[doc_id] and not toxic_labels[doc_id]
        },
        key=lambda t: (-len(t), t),
    )
    first = clean_texts[0]
    second = clean_texts[40]
    third = clean_texts[80]
    injected_by_stage = {
        "toxicity": (10, second + " You stupid idiot. Pathetic loser."),
        "quality": (11, "$$$ ".join(third.split())),
        "exact_dedup": (12, third.replace(" ", "\t ")),
        "near_dedup": (13, first + " Again."),
    }
    docs_df = make_documents_df(
        spark,
        [(1, first), (2, second), (3, third), (3, third), *injected_by_stage.values()],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = write_scratch_table(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes and not row_multiset(
            filtered_df
        ) - row_multiset(docs_df)
        assert {
            row[:2]
            for row in row_multiset(docs_df).keys() - row_multiset(filtered_df).keys()
        } == {injected_by_stage[name]}
        docs_df = filtered_df
    packed_lengths_df = (
        corpus_pipeline.packing(spark, docs_df, corpus).groupBy("doc_id").sum("length")
    )
    assert row_multiset(packed_lengths_df) == {
        (n, len(ids_of(text)) + 1): 1
        for n, text in enumerate([first, second, third], 1)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:2])
def test_filters_do_not_modify_edge_case_rows(spark, corpus, name, stage):
    quality_labels = read_column_by_key(corpus, "labels", value="quality")
    toxic_labels = read_column_by_key(corpus, "labels", value="toxic")
    clean_text = max(
        (
            text
            for n, text in read_column_by_key(corpus).items()
            if quality_labels.get(n) and not toxic_labels[n]
        ),
        key=len,
    )
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, clean_text), (7, clean_text), (7, clean_text)]
    )
    model = jobs.quality_model(spark, corpus)
    expected = {
        row: n
        for row, n in row_multiset(docs_df).items()
        if name == "toxicity" or model.score(row[1] or "") >= 0.7
    }
    assert (
        row_multiset(stage(spark, docs_df, corpus)) == expected
        and sum(n for row, n in expected.items() if row[1] == clean_text) == 3
    )


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        jobs.read_table(spark, corpus, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
