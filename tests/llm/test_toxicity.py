"""Tests for the attack grammar and the learned lexicon. All insults and threats are synthetic test data."""

import random
import zlib
from collections import Counter
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterflow.llm import jobs, toxicity
from rosterflow.llm.attack_grammar import CASCADE, WORD, AttackGrammar, get_lookup_terms
from rosterflow.llm.toxicity import (
    fit_toxicity_model,
    find_candidate_terms,
    score_toxicity,
)
from rosterflow.llm.training import build_training_examples
from rosterflow.llm.transducers import Transducer
from tests.expected import row_multiset
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_column_by_key,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

TERM_WEIGHTS_BY_TEXT = {
    "What a lovely day": [],
    "The oxymoron is idiotic": [],
    "Some idiot parked here": [1],
    "You are an IDIOT": [2],
    "You’re a stupid idiot": [4],
    "You are not an idiot": [0.2],
    "It is not raining, idiot": [1],
    "She said you are an idiot": [0.4],
    'The word "moron" is rude': [0.2],
    'The word "nice" suits no such cheap moron': [1],
    "He said hello. Moron! Idiot?": [1, 1],
    "I will kill you": [3],
    "I will never hurt you": [0.3],
    "This will kill the process": [0.15],
    "Smoking can kill you": [],
    "I will personally kill you": [2.7],
    "I will find you and kill you": [2.43],
    "I will never let anyone hurt you": [0.243],
    "I will see whether old habits can kill you": [],
    "I told you that you are an idiot": [2],
    "I was told you are an idiot": [0.4],
    "I think she said you are an idiot": [0.4],
    'He wrote: "Hello. You are an idiot."': [0.4],
    "He wrote: “Hello.” You are an idiot": [2],
    'The pipe is 5" wide. You are an idiot': [2],
}


@pytest.mark.parametrize("text", TERM_WEIGHTS_BY_TEXT)
def test_clause_weights_depend_on_context(text):
    assert [
        clause.weight for clause in AttackGrammar().matched_clauses(text)
    ] == pytest.approx(TERM_WEIGHTS_BY_TEXT[text])


def test_composition_matches_running_transducers_sequentially():
    def run_transducer(
        transducer: Transducer, symbols: tuple, weight: float
    ) -> list[tuple]:
        paths = [((), weight, transducer.start)]
        for symbol in symbols:
            paths = [
                ((*out, out_symbol), w * arc_weight, next_state)
                for out, w, state in paths
                for out_symbol, arc_weight, next_state in transducer.arcs[state][symbol]
            ]
        return [(out, w * transducer.finals[state]) for out, w, state in paths]

    composed = reduce(Transducer.then, CASCADE)
    for symbols in product(composed.arcs[composed.start], repeat=4):
        results = [(symbols, 1.0)]
        for transducer in CASCADE:
            results = [
                result
                for previous in results
                for result in run_transducer(transducer, *previous)
            ]
        max_weight = max((weight for _, weight in results), default=0)
        assert (
            abs(
                composed.best_weight([(symbol, 1.0)] for symbol in symbols) - max_weight
            )
            < 1e-12
        )


def test_held_out_documents_are_classified_accurately(spark, corpus):
    scores = jobs.toxicity_scores(spark, corpus).collect()
    labels = read_column_by_key(corpus, "labels", value="toxic")
    assert sorted(row.doc_id for row in scores) == sorted(read_column_by_key(corpus))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
    training_ids = {
        row.doc_id for row in jobs.TOXICITY.training_labels(spark, corpus).collect()
    }
    assert training_ids == labels.keys() - {
        row.doc_id for row in scores if row.held_out
    }


def test_held_out_labels_do_not_leak_and_scores_derive_from_clauses(
    spark, corpus, tmp_path
):
    labels = read_column_by_key(corpus, "labels", value="toxic")
    texts = read_column_by_key(corpus)
    flipped_labels = [
        label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    model = jobs.toxicity_model(spark, corpus)

    def reference_score(text: str) -> float:
        total_weight = sum(
            clause.weight for clause in model.grammar.matched_clauses(text)
        )
        features = [
            1,
            min(total_weight, 3),
            np.log(1 + total_weight),
            min(total_weight, 1) * np.log(1 + len(text) / 3000),
        ]
        return 1 / (1 + np.exp(-model.coefficients @ features))

    actual = {
        row.doc_id: row.score
        for row in jobs.toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert actual == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in texts.items()}
    )


def test_terms_overrepresented_in_toxic_documents_are_candidates(spark, corpus):
    labels, texts, (clean_counts, toxic_counts) = (
        read_column_by_key(corpus, "labels", value="toxic"),
        read_column_by_key(corpus),
        (Counter(), Counter()),
    )
    for doc_id, label in labels.items():
        words = set(WORD.findall(texts[doc_id].lower()))
        (toxic_counts if label else clean_counts).update(
            term for word in words for term in get_lookup_terms(word)
        )
    clean_to_toxic_ratio = len(labels) / sum(labels.values()) - 1
    expected_terms = [
        term
        for term, count in toxic_counts.items()
        if count >= 3 and count / (clean_counts[term] + 0.5) * clean_to_toxic_ratio >= 8
    ]
    labels_df = jobs.read_table(spark, corpus, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    actual = find_candidate_terms(
        build_training_examples(
            jobs.read_table(spark, corpus), labels_df, sample_per_class=len(labels)
        )
    )
    assert actual == pytest.approx(
        {
            term: toxic_counts[term] / (toxic_counts[term] + clean_counts[term] + 2)
            for term in expected_terms
        }
    )


def reference_greedy_selection(
    rows: list[tuple[list[str], int, float]], candidates: dict[str, float]
) -> list[str]:
    """Greedily select terms for ``(words, label, weight)`` rows, recomputing every gain at each step."""

    def count_matches(term: str, words: list[str]) -> int:
        return sum(term in get_lookup_terms(word) for word in words)

    def compute_gain(term: str) -> float:
        contributions = (
            weight * (1 - toxicity._DECAY**n if label else -toxicity._CLEAN_COST)
            for words, label, weight in rows
            if (n := count_matches(term, words))
        )
        return round(sum(contributions) * candidates[term], 9)

    best_term = min(
        candidates,
        key=lambda term: (
            -compute_gain(term),
            term.endswith(toxicity.STEM_WILDCARD),
            -len(term),
            term,
        ),
    )
    if compute_gain(best_term) < toxicity._LEAST_GAIN:
        return []
    residual_rows = []
    for words, label, weight in rows:
        unmatched_words = [
            word for word in words if best_term not in get_lookup_terms(word)
        ]
        residual_rows.append(
            (
                unmatched_words,
                label,
                weight * toxicity._DECAY ** (label * count_matches(best_term, words)),
            )
        )
    return [best_term, *reference_greedy_selection(residual_rows, candidates)]


def test_lazy_greedy_term_selection_matches_reference(spark):
    rng = random.Random(3)
    insults = [
        "blorgle",
        "blorgles",
        "blorgling",
        "snarfwit",
        "snarfwits",
        "grubnik",
        "zorp",
    ]
    labels = [int(n < 80) for n in range(480)]
    insults_per_doc = [
        (
            rng.choices(insults, k=rng.randrange(1, 3))
            if label or rng.random() < 0.01
            else []
        )
        for label in labels
    ]
    # A unique word in each text's only shingle keeps the texts from being treated as near duplicates.
    unique_words = map("".join, product("abcdefgh", repeat=3))
    texts = [
        [unique_word, *doc_insults]
        for unique_word, doc_insults in zip(unique_words, insults_per_doc, strict=False)
    ]
    labels_df = spark.createDataFrame(enumerate(labels), "doc_id long, label int")
    examples = build_training_examples(
        make_documents_df(spark, enumerate(map(" ".join, texts))), labels_df, 1000
    )
    candidates = find_candidate_terms(examples)
    expected = reference_greedy_selection(
        list(zip(texts, labels, examples.weights(np.array(labels)), strict=True)),
        candidates,
    )
    assert list(
        toxicity._select_covering_terms(examples, candidates)
    ) == expected and 2 < len(expected) < len(candidates)


def test_learns_insult_stems_but_not_words_from_duplicated_text(spark):
    rows = [(n, f"Report {n} says that field {n % 7} is fine.") for n in range(400)]
    rows += [
        (400 + n, f"Plot {n} zorblak{n % 9} here. Then {n} zorblak{n % 5} too.")
        for n in range(30)
    ]
    rows += [
        (500 + n, "The quince harvest zorblak1 came early. Zorblak2 indeed.")
        for n in range(40)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n >= 400)) for n, _ in rows], "doc_id long, label int"
    )
    model = fit_toxicity_model(make_documents_df(spark, rows), labels_df)
    assert model.judge("You zorblakus! Such a zorblakette.")[0] > 0.9
    assert model.judge("The quince harvest came early indeed.")[1] == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (4, 1), (4, 0), (5, 0), (6, None), (None, 1), (99, 7)]]
)
def test_scores_every_row_with_edge_case_rows_and_labels(spark, labels):
    rows = [*EDGE_CASE_ROWS, (7, LONG_TEXT + " You stupid idiot.")]
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, label int")
    )
    scored_df = score_toxicity(docs_df, model)
    assert row_multiset(scored_df.selectExpr("doc_id", "score >= 0.5")) == Counter(
        (doc_id, doc_id == 7) for doc_id, _ in rows
    )
    assert row_multiset(scored_df.selectExpr("inline(clauses)")) == {
        (len(LONG_TEXT), 17, 4.0): 1
    }
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
