"""Predict which beneficiaries will drop out of the next quarter's roster."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.file_names import name_field
from rosterflow.operators.crosswalk import resolve_person_ids
from rosterflow.operators.enrichment import DELIVERY_KEY
from rosterflow.operators.relational import aggregate_by_keys, union_all

ROSTER_FEATURE_COLUMNS = ["bene_death_dt", "enrollflag12", "assigned_before"]

# Use few features, all from the example's own delivery, so that a few dozen dropouts are enough to train on.
FEATURES = {
    "practice_services": "log1p(greatest(services, 0))",
    "provider_services": "log1p(greatest(provider_services, 0))",
    "no_practice_services": "double(services <= 0)",
    "no_provider_services": "double(provider_services <= 0)",
    "deceased": "double(deceased)",
    "ineligible_at_window_end": "double(lapsed)",
    "first_assignment": "double(newcomer)",
}
_REG_PARAM = 0.02


def label_examples(
    listings_df: DataFrame, quarters_df: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Label each ID on the earlier of two consecutive rosters as ``dropped`` if the person is not on the later one."""
    roster_df = listings_df.filter("bene_mbi_id IS NOT NULL").join(
        quarters_df, "file_name"
    )
    quarter_keys = ["aco_id", "performance_year", "previous_period"]
    beneficiaries_df = aggregate_by_keys(
        roster_df,
        [*quarter_keys, "file_name", "is_later", "bene_mbi_id"],
        deceased="count(bene_death_dt) > 0",
        lapsed="count_if(enrollflag12 = 0) > 0",
        newcomer="count_if(assigned_before = 0) > 0",
    )
    resolved_df = resolve_person_ids(beneficiaries_df, crosswalk)
    retained_df = (
        resolved_df.filter("is_later")
        .selectExpr(*quarter_keys, "person_id", "true AS stayed")
        .distinct()
    )
    return (
        resolved_df.filter("NOT is_later")
        .join(retained_df, [*quarter_keys, "person_id"], "left")
        .selectExpr(
            "aco_id",
            "performance_year",
            "previous_period AS file_period",
            "bene_mbi_id",
            name_field("delivery_id"),
            "deceased",
            "lapsed",
            "newcomer",
            "stayed IS NULL AS dropped",
        )
    )


def add_service_counts(
    examples: DataFrame, practices: DataFrame, providers: DataFrame
) -> DataFrame:
    """Add each example's service totals from the practice and provider tables of the same delivery."""
    services_df = union_all([practices, providers])
    totals_df = aggregate_by_keys(
        services_df,
        DELIVERY_KEY,
        services="sum(b_em_line_cnt_t)",
        provider_services="sum(pcs_count)",
    )
    return examples.join(totals_df, DELIVERY_KEY, "left").fillna(
        0, ["services", "provider_services"]
    )


def _add_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})"))
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a regularised logistic regression. The examples must include both classes."""
    training_df = _add_features(examples).selectExpr(
        "features", "double(dropped) AS label"
    )
    return LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training_df)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the predicted dropout ``probability`` to each example."""
    scored_df = model.transform(_add_features(examples))
    return scored_df.select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of a baseline that ranks by fewest services.

    The AUC is derived from counts per score. Probabilities are rounded to five decimal places to bound cardinality.
    """
    rankings_df = scored_df.selectExpr(
        "dropped",
        "stack(2, 'model', round(probability, 5), 'fewest_services', double(-services)) AS (ranking, score)",
    )
    counts_df = aggregate_by_keys(
        rankings_df,
        ["ranking", "score"],
        went="count_if(dropped)",
        stayed="count_if(NOT dropped)",
    )
    negatives_below_expr = "sum(stayed) OVER (PARTITION BY ranking ORDER BY score) - stayed / 2 AS outranked"
    return aggregate_by_keys(
        counts_df.selectExpr("*", negatives_below_expr),
        ["ranking"],
        area_under_roc="try_divide(sum(went * outranked), double(sum(went)) * sum(stayed))",
    )
