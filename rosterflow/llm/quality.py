"""Document quality classifier: a support vector machine with Naive Bayes features (Wang and Manning, 2012).

Spark computes the per-class document frequency of each n-gram over all labelled documents. The binary features
are scaled by the resulting log-count ratios, and a linear hinge-loss model is fitted to a bounded sample by dual
coordinate descent (Hsieh et al., 2008). The model has a fixed size, and scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.batches import filter_rows, map_batches, map_rows
from rosterflow.llm.documents import whole_text
from rosterflow.llm.ngrams import FEATURES, extract_ngram_features
from rosterflow.llm.training import build_training_examples, fit_logistic, sigmoid
from rosterflow.operators.relational import aggregate_by_keys

_MIN_DOC_FREQUENCY = 3
_CALIBRATION_FOLDS = 3
# Prior slope and intercept for calibration. With no training examples all margins are 0, so every document is kept.
_PRIOR_CALIBRATION = np.array([4.0, 1.0])
_TOLERANCE = 0.05
_MOST_EPOCHS = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, the bias, and a logistic calibration from margin to probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Return the signed margin of a text's features relative to the separating hyperplane."""
        return (
            self.weights[features] @ _scale_features(self.ratios, features) + self.bias
        )

    def score(self, text: str) -> float:
        """Return the probability that a text is high quality."""
        return float(
            sigmoid(
                self.slope * self.margin(extract_ngram_features(text)) + self.intercept
            )
        )


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scale binary features by their ratios and L2-normalize, so long and short texts carry equal weight."""
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for label, text in zip(
            batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            counts[label][extract_ngram_features(text)] += 1
    seen_features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "feature": seen_features,
            "bad": counts[0, seen_features],
            "good": counts[1, seen_features],
        }
    )


def log_count_ratios(labelled_docs: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good texts to that in bad texts.

    Features found in only one or two texts get 0, since they would leak those texts' labels without generalizing.
    """
    partial_counts = map_batches(
        labelled_docs.select("label", "text"),
        _count_by_class,
        "feature long, bad long, good long",
    )
    feature_ids, *count_columns = (
        aggregate_by_keys(partial_counts, ["feature"], bad="sum(bad)", good="sum(good)")
        .toArrow()
        .columns
    )
    counts = np.array([column.to_numpy() for column in count_columns])
    ratios = np.zeros(FEATURES, np.float32)
    is_frequent = counts.sum(axis=0) >= _MIN_DOC_FREQUENCY
    bad_counts, good_counts = counts[:, is_frequent] + smoothing
    ratios[feature_ids.to_numpy()[is_frequent]] = np.log(
        good_counts / good_counts.sum()
    ) - np.log(bad_counts / bad_counts.sum())
    return ratios


def dual_coordinate_descent(
    examples: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Minimise half the squared weight norm plus ``cost`` times the hinge loss, one dual variable at a time.

    Iterates until every update is below the tolerance, and raises ``ArithmeticError`` if it fails to converge.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    active_set = np.arange(len(examples))
    for _ in range(_MOST_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(active_set):
            features, sign = examples[i], 2 * labels[i] - 1
            values = _scale_features(ratios, features)
            margin_violation = 1 - sign * (weights[features] @ values + bias)
            step = (
                min(max(alphas[i] + margin_violation / (values @ values + 1), 0), cost)
                - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step))
        # Shrinking: iterate over only the support vectors until they converge, then verify on all examples.
        converged = max_step < _TOLERANCE
        if converged and len(active_set) == len(examples):
            return QualityModel(ratios, weights, float(bias))
        active_set = np.arange(len(examples)) if converged else np.flatnonzero(alphas)
    raise ArithmeticError(
        f"The support vectors have not settled after {_MOST_EPOCHS} passes; lower the cost"
    )


def _collect_sample(
    sample: DataFrame, max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    featurized = map_rows(
        sample,
        lambda text: [extract_ngram_features(text)],
        ["text"],
        "features array<int>",
        ["draw", "label"],
    )
    with_running_total = featurized.selectExpr(
        "*", "sum(size(features)) OVER (PARTITION BY label ORDER BY draw) AS indicators"
    )
    table = with_running_total.filter(f"indicators <= {max_indicators}").toArrow()
    order = np.argsort(table["draw"].to_numpy())
    return [table["features"][i].values.to_numpy() for i in order], table[
        "label"
    ].to_numpy()[order]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 4000,
    sample_indicators_per_class: int = 8_000_000,
    cost: float = 10.0,
) -> QualityModel:
    """Train on the documents marked good (1) or bad (0) in ``labels``, a table of ``(doc_id, label)`` rows.

    Log-count ratios are computed over all labelled documents. The SVM is trained on at most ``sample_per_class``
    whole documents per class, or fewer if their total feature count exceeds ``sample_indicators_per_class``.
    Scores are calibrated on cross-validated margins. With no labels, every text scores 0.73.
    """
    training_data = build_training_examples(docs, labels, sample_per_class)
    ratios = log_count_ratios(training_data.texts)
    examples, sample_labels = _collect_sample(
        training_data.sample, sample_indicators_per_class
    )

    margins = np.zeros(len(examples))
    folds = np.arange(len(examples)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_idx, holdout_idx = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        fold_model = dual_coordinate_descent(
            [examples[i] for i in train_idx], sample_labels[train_idx], ratios, cost
        )
        margins[holdout_idx] = [fold_model.margin(examples[i]) for i in holdout_idx]
    design_matrix = np.column_stack([margins, np.ones(len(examples))])
    slope, intercept = fit_logistic(
        design_matrix,
        sample_labels,
        training_data.weights(sample_labels),
        _PRIOR_CALIBRATION,
        pull=0.3,
    )
    return replace(
        dual_coordinate_descent(examples, sample_labels, ratios, cost),
        slope=slope,
        intercept=intercept,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``score`` from 0 to 1 that depends only on each row's full text.

    A null text is scored as an empty string. Rows are independent, so null or duplicate ids pass through and
    empty input gives empty output. Other columns are ignored, and including ``score`` in ``keep`` is an error.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(
        docs,
        lambda text: [broadcast_model.value.score(text)],
        [whole_text()],
        "score double",
        keep,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_rows(
        docs, lambda text: broadcast_model.value.score(text) >= threshold, whole_text()
    )
