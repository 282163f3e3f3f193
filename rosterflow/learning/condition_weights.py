"""Model the delivered risk score as a demographic component plus one weight per condition."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rosterflow.analytics.conditions import PRESENT_CONDITIONS
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.schemas import CONDITION_FLAGS

TRAINING_COLUMNS = [
    "hcc_version",
    "agnd_score",
    "dem_agnd_score",
    "new_enrollee",
    "hcc_cols",
]
TERMS = ("intercept", "dem_agnd_score", *CONDITION_FLAGS)
_TARGET_INDEX = len(TERMS)


def build_training_examples(enrolled_df: DataFrame) -> DataFrame:
    """Return enrolled listings with an aged non-dual score, excluding new enrollees, whose scores ignore conditions."""
    required_cols = ["bene_mbi_id", "hcc_version", "agnd_score", "dem_agnd_score"]
    return enrolled_df.where("new_enrollee = 0").dropna(subset=required_cols)


def _compute_gram_matrix(examples_df: DataFrame) -> DataFrame:
    """Compute the upper triangle of the Gram matrix of terms and target: at most 7,626 rows per HCC version."""
    entries_expr = f"""
        filter(concat(
            array(struct(0 AS term, 1D AS value), struct(1 AS term, double(dem_agnd_score) AS value)),
            transform({PRESENT_CONDITIONS}, number -> struct(number + 1 AS term, 1D AS value)),
            array(struct({_TARGET_INDEX} AS term, double(agnd_score) AS value))), entry -> entry.value != 0) AS entries"""
    products_df = (
        examples_df.selectExpr("hcc_version", entries_expr)
        .selectExpr("*", "posexplode_outer(entries) AS (position, row)")
        .selectExpr(
            "*", "explode(slice(entries, position + 1, size(entries))) AS column"
        )
        .selectExpr(
            "hcc_version",
            "row.term AS i",
            "column.term AS j",
            "row.value * column.value AS product",
        )
    )
    return aggregate_by_keys(
        products_df, ["hcc_version", "i", "j"], total="sum(product)", support="count(*)"
    )


def fit_weights(examples_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression per HCC version, returning each ``term`` with its weight and the version's ``rmse``.

    The normal equations for all versions are aggregated in a single pass, then solved exactly.
    """
    terms, target_index = list(TERMS), _TARGET_INDEX

    # Defined locally so that it is pickled by value and executors do not need this package installed.
    def solve_ridge(pdf):
        moments = np.zeros((target_index + 1, target_index + 1))
        moments[pdf.i, pdf.j] = moments[pdf.j, pdf.i] = pdf.total
        support = (
            pdf[pdf.i == pdf.j]
            .set_index("i")
            .support.reindex(range(target_index), fill_value=0)
            .to_numpy()
        )
        xtx = moments[:target_index, :target_index]
        xty = moments[:target_index, target_index]
        weights = np.linalg.solve(
            xtx + np.diag([0.0] + [penalty] * (target_index - 1)), xty
        )
        squared_error = max(
            moments[target_index, target_index]
            - 2 * weights @ xty
            + weights @ xtx @ weights,
            0.0,
        )
        return pd.DataFrame(
            {
                "hcc_version": pdf.hcc_version.iloc[0],
                "term": terms,
                "support": support,
                "weight": np.where(support > 0, weights, 0.0),
                "rmse": np.sqrt(squared_error / support[0]),
            }
        )

    schema = (
        "hcc_version string, term string, support bigint, weight double, rmse double"
    )
    return (
        _compute_gram_matrix(examples_df)
        .groupBy("hcc_version")
        .applyInPandas(solve_ridge, schema)
    )
