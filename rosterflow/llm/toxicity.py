"""Toxicity scoring based on the clauses matched by a weighted attack grammar.

The grammar's structure is fixed, and its insult lexicon is learned from labelled data in any language. Spark counts
words and stems by class over all labelled documents. Terms associated with the toxic class are then selected by their
coverage of a bounded sample, which is also used to calibrate the score. Scoring runs in the scan stage.
"""

import heapq
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.attack_grammar import (
    STEM_LENGTHS,
    STEM_WILDCARD,
    WORD,
    AttackGrammar,
    ClauseMatch,
    fold_case,
    get_lookup_terms,
)
from rosterflow.llm.batches import filter_rows, map_batches, map_rows
from rosterflow.llm.documents import whole_text
from rosterflow.llm.training import (
    TrainingExamples,
    build_training_examples,
    fit_logistic,
    sigmoid,
)
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.scratch import write_scratch_table

_WORDS_PER_FLUSH = 300_000
_MIN_TOXIC_DOCUMENTS = 3
_MIN_RATE_RATIO = 8
# Minimum gain (in toxic documents covered) to select a term, and the penalty per clean document containing it.
_LEAST_GAIN, _CLEAN_COST = 0.5, 0.03
# Fraction of a toxic document's weight that remains uncovered after each match.
_DECAY = 0.7
# Without labels, one targeted attack or two untargeted ones make a document toxic.
# The order matches ``_extract_match_features``.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.0, 1.0, -0.3])


@dataclass(frozen=True)
class ToxicityModel:
    """An attack grammar with its lexicon, and the logistic coefficients that map its matches to a probability."""

    grammar: AttackGrammar
    coefficients: np.ndarray

    def judge(self, text: str) -> tuple[float, list[ClauseMatch]]:
        """Return the probability that the text is toxic, along with the matched clauses."""
        clauses = list(self.grammar.matched_clauses(text))
        return (
            float(sigmoid(self.coefficients @ _extract_match_features(text, clauses))),
            clauses,
        )


def _extract_match_features(text: str, clauses: Sequence[ClauseMatch]) -> list[float]:
    """Return the intercept, capped match weight, log match weight, and a text length term for chance matches."""
    total_weight = sum(clause.weight for clause in clauses)
    return [
        1.0,
        min(total_weight, 3.0),
        math.log1p(total_weight),
        min(total_weight, 1.0) * math.log1p(len(text) / 3000),
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = [Counter(), Counter()]

    def flush() -> Iterator[pa.RecordBatch]:
        for label, counter in enumerate(counts):
            if counter:
                yield pa.record_batch(
                    {
                        "word": [*counter],
                        "label": [label] * len(counter),
                        "n": [*counter.values()],
                    }
                )
                counter.clear()

    for batch in batches:
        for label, text in zip(
            batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            counts[label].update(set(WORD.findall(fold_case(text))))
        if sum(map(len, counts)) > _WORDS_PER_FLUSH:
            yield from flush()
    yield from flush()


def _term_counts(labelled_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each word, and sum those counts for each stem."""
    partial_counts_df = map_batches(
        labelled_df.select("label", "text"),
        _count_words,
        "word string, label long, n long",
    )
    words_df = aggregate_by_keys(
        partial_counts_df,
        ["word"],
        toxic="sum(n * label)",
        clean="sum(n * (1 - label))",
    )
    stem_exprs = ", ".join(
        f"IF(length(word) >= {n}, left(word, {n}) || '{STEM_WILDCARD}', NULL)"
        for n in STEM_LENGTHS
    )
    terms_df = words_df.selectExpr(
        f"explode(array(word, {stem_exprs})) AS term", "toxic", "clean"
    ).filter("term IS NOT NULL")
    return aggregate_by_keys(terms_df, ["term"], toxic="sum(toxic)", clean="sum(clean)")


def find_candidate_terms(examples: TrainingExamples) -> dict[str, float]:
    """Return the words and stems that are far more frequent in toxic documents than clean ones, with their precision.

    Rates are computed over all labelled documents. Only terms found in the sample's toxic documents can cover any of
    them, so no others are collected, and the sample size also bounds the lexicon size.
    """
    rate_ratio = F.expr(
        f"toxic / (clean + 0.5) * {examples.totals[0]} / {max(examples.totals[1], 1)}"
    )
    toxic_terms_df = _term_counts(examples.texts).filter(
        (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (rate_ratio >= _MIN_RATE_RATIO)
    )
    candidates_df = toxic_terms_df.join(
        _term_counts(examples.sample.filter("label = 1")), "term", "left_semi"
    )
    return dict(
        candidates_df.selectExpr("term", "toxic / (toxic + clean + 2)").collect()
    )


def _select_covering_terms(
    examples: TrainingExamples, candidates: dict[str, float]
) -> dict[str, float]:
    """Greedily select terms by their marginal coverage of the toxic documents.

    This drops words that merely co-occur with insults. Near-duplicate documents, identified by the MinHash of their
    word trigrams, count as one. Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """
    broadcast_terms = examples.sample.sparkSession.sparkContext.broadcast(
        frozenset(candidates)
    )

    def extract_minhash_and_word_counts(text: str) -> tuple[int, list[tuple[str, int]]]:
        words = WORD.findall(fold_case(text))
        trigrams = map(" ".join, zip(words, words[1:], words[2:], strict=False))
        minhash = min(
            map(zlib.crc32, map(str.encode, trigrams)),
            default=zlib.crc32(text.encode()),
        )
        return minhash, [
            (word, n)
            for word, n in Counter(words).items()
            if not broadcast_terms.value.isdisjoint(get_lookup_terms(word))
        ]

    matches_df = map_rows(
        examples.sample,
        extract_minhash_and_word_counts,
        ["text"],
        "family long, words map<string, int>",
        ["draw", "label"],
    )
    rows = sorted(matches_df.collect(), key=lambda row: row.draw)
    weights = examples.weights(np.array([row.label for row in rows], int))
    cluster_sizes = Counter((row.family, row.label) for row in rows)
    doc_weights = [
        weight / cluster_sizes[row.family, row.label]
        for row, weight in zip(rows, weights, strict=True)
    ]
    uncovered_postings = defaultdict(dict)
    words_by_term = defaultdict(list)
    for doc_index, row in enumerate(rows):
        for word, n in row.words.items():
            uncovered_postings[word][doc_index] = n
    for word in uncovered_postings:
        for term in candidates.keys() & get_lookup_terms(word):
            words_by_term[term].append(word)

    def count_matches(term: str) -> Counter:
        counts = Counter()
        for word in words_by_term[term]:
            counts.update(uncovered_postings[word])
        return counts

    def get_priority(term: str) -> tuple[float, bool, int, str]:
        """Return a min-heap key that orders by highest gain, breaking ties by the most specific term."""
        gain = sum(
            doc_weights[doc_index]
            * (1 - _DECAY ** n if rows[doc_index].label else -_CLEAN_COST)
            for doc_index, n in count_matches(term).items()
        )
        return (
            -round(gain * candidates[term], 9),
            term.endswith(STEM_WILDCARD),
            -len(term),
            term,
        )

    selected = {}
    heap = sorted(map(get_priority, words_by_term))
    while heap and -heap[0][0] >= _LEAST_GAIN:
        term = heap[0][-1]
        if (priority := get_priority(term)) != heap[0]:
            heapq.heapreplace(heap, priority)
            continue
        selected[heapq.heappop(heap)[-1]] = candidates[term]
        for doc_index, n in count_matches(term).items():
            doc_weights[doc_index] *= _DECAY ** (n * rows[doc_index].label)
        uncovered_postings.update((word, {}) for word in words_by_term[term])
    return selected


def fit_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, sample_per_class: int = 8000
) -> ToxicityModel:
    """Fit a model on the documents that the ``(doc_id, label)`` rows of ``labels_df`` mark as toxic (1) or clean (0).

    Term counts use all labelled documents. Lexicon selection and score calibration use at most
    ``sample_per_class`` full documents per class. With no labels, the model falls back to the grammar and its few
    built-in insults.
    """
    examples = build_training_examples(docs_df, labels_df, sample_per_class)
    examples = examples._replace(sample=write_scratch_table(examples.sample))
    grammar = AttackGrammar(
        _select_covering_terms(examples, find_candidate_terms(examples))
    )

    def extract_features(text: str) -> list[list[float]]:
        return [_extract_match_features(text, list(grammar.matched_clauses(text)))]

    rows = sorted(
        map_rows(
            examples.sample,
            extract_features,
            ["text"],
            "evidence array<double>",
            ["draw", "label"],
        ).collect()
    )
    features = np.reshape(
        [row.evidence for row in rows], (len(rows), len(_PRIOR_COEFFICIENTS))
    )
    labels = np.array([row.label for row in rows], int)
    return ToxicityModel(
        grammar,
        fit_logistic(
            features, labels, examples.weights(labels), _PRIOR_COEFFICIENTS, pull=1.0
        ),
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, a ``score`` from 0 to 1, and matched ``clauses`` as (start, length, weight).

    The score depends only on the full text. Null text is treated as empty and scores like any other text with no
    matched clauses. Rows are scored independently, so null or duplicate ids pass through and empty input gives empty
    output. Columns not in ``keep`` are ignored, and a kept column that collides with an output column is rejected.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    output_schema = (
        "score double, clauses array<struct<start: int, length: int, weight: double>>"
    )
    return map_rows(
        docs_df,
        lambda text: broadcast_model.value.judge(text),
        [whole_text()],
        output_schema,
        keep,
    )


def drop_toxic(docs_df: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return filter_rows(
        docs_df,
        lambda text: broadcast_model.value.judge(text)[0] < threshold,
        whole_text(),
    )
