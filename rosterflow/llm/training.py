"""Shared classifier training utilities: labelled examples, bounded sampling and calibration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import materialize_with_broadcast_hint, whole_text
from rosterflow.operators.relational import first_per_key, aggregate_by_keys, union_all


class TrainingExamples(NamedTuple):
    """All labelled texts, the class counts for labels 0 and 1, and a stratified sample."""

    texts: DataFrame
    totals: np.ndarray
    sample: DataFrame

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return the sample weights: the number of labelled texts that each sampled text represents."""
        return (self.totals / np.maximum(np.bincount(labels, minlength=2), 1))[labels]


def held_out(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, by CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, sample_per_class: int
) -> TrainingExamples:
    """Join documents to ``(doc_id, label)`` rows. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.

    Sampling uses a hash of the id, so it does not depend on partitioning or row order.
    """
    valid_labels_df = aggregate_by_keys(
        labels_df.filter("label IN (0, 1)"), ["doc_id"], label="int(max(label))"
    )
    texts_df = docs_df.select("doc_id", whole_text().alias("text")).join(
        materialize_with_broadcast_hint(valid_labels_df), "doc_id"
    )
    hashed_ids_df = materialize_with_broadcast_hint(
        texts_df.select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
    )
    class_counts = np.array(
        hashed_ids_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    sampled_ids_df = union_all(
        hashed_ids_df.filter(f"label = {label}").orderBy("draw").limit(sample_per_class)
        for label in (0, 1)
    )
    sample_df = docs_df.select("doc_id", whole_text().alias("text")).join(
        materialize_with_broadcast_hint(sampled_ids_df.distinct()), "doc_id"
    )
    return TrainingExamples(
        texts_df, class_counts, first_per_key(sample_df, ["doc_id"], "text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit a small logistic regression by Newton's method, L2-regularized towards ``prior`` with strength ``pull``."""

    def compute_loss(coefficients: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))
        return weights @ log_loss + pull / 2 * np.sum((coefficients - prior) ** 2)

    estimate = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ estimate)
        gradient = features.T @ (weights * (probabilities - labels)) + pull * (
            estimate - prior
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(estimate - step) > compute_loss(estimate):
            step /= 2
        estimate -= step
        if np.abs(step).max() < 1e-8:
            return estimate
    raise ArithmeticError("The calibration does not converge")
