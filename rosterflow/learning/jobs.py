"""Machine learning jobs. Each trains on the input tables at ``source`` and publishes its model to ``output``."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.analytics.conditions import CONDITION_COLUMNS
from rosterflow.analytics.rosters import pair_consecutive_quarters
from rosterflow.learning import condition_weights, dropout, identity_matching, segments
from rosterflow.operators.crosswalk import resolve_person_ids
from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.plans.output import Output
from rosterflow.plans.reports import Reports
from rosterflow.session import run_concurrently
from rosterflow.sources.inputs import Input
from rosterflow.sources.scratch import checkpoint, checkpoint_lookup_table

log = logging.getLogger(__name__)


def _build_dropout_examples(reports: Reports) -> DataFrame:
    quarter_pairs_df, crosswalk_df = run_concurrently(
        reports.spark,
        [
            lambda: checkpoint_lookup_table(pair_consecutive_quarters(reports.catalog)),
            lambda: reports.crosswalk,
        ],
    )
    roster_df = reports.staged(
        "raw_assigned", "bene_mbi_id", "file_name", *dropout.ROSTER_FEATURE_COLUMNS
    )
    return dropout.add_service_counts(
        dropout.label_examples(roster_df, quarter_pairs_df, crosswalk_df),
        reports.detail("raw_practices", ["b_em_line_cnt_t"]),
        reports.detail("raw_providers", ["pcs_count"]),
    )


def predict_dropout(
    spark: SparkSession, source: Input, output: str | None = None
) -> DataFrame:
    """Train on earlier years to predict who drops off the next quarter's roster, and score the latest year.

    The model is saved and reloaded for scoring. ``dropout_quality`` records its path and compares it with a baseline
    that ranks by fewest services. Unless the training data has both classes, every probability is 0.5.
    """
    writer = Output(spark, output)
    examples_df = checkpoint(_build_dropout_examples(Reports(spark, source)))
    latest_year, *first_year_per_class = aggregate_by_keys(
        examples_df,
        [],
        latest="max(performance_year)",
        first_drop="min(IF(dropped, performance_year, NULL))",
        first_stay="min(IF(dropped, NULL, performance_year))",
    ).first()
    year = F.col("performance_year")
    if all(
        first_year not in (None, latest_year) for first_year in first_year_per_class
    ):
        model_path = writer.new_folder("dropout_model")
        dropout.train(examples_df.filter(year < latest_year)).save(model_path)
        scored_df = dropout.score(
            LogisticRegressionModel.load(model_path),
            examples_df.filter(year == latest_year),
        )
    else:
        model_path = None
        scored_df = examples_df.filter(year == latest_year).withColumn(
            "probability", F.lit(0.5)
        )
    metrics_df = dropout.compute_roc_auc(scored_df).withColumn(
        "model_path", F.lit(model_path).cast("string")
    )
    for row in writer.publish("dropout_quality", metrics_df).collect():
        log.info(
            "Area under the ROC curve of %s in %s: %s",
            row.ranking,
            latest_year,
            row.area_under_roc,
        )
    return scored_df.select(
        "aco_id", "file_period", "bene_mbi_id", "dropped", "probability"
    )


def fit_condition_weights(
    spark: SparkSession, source: Input, output: str | None = None
) -> DataFrame:
    """Fit each condition's contribution to the risk score, and publish the weights and the RMSE per HCC version."""
    examples_df = condition_weights.build_training_examples(
        Reports(spark, source).enrolled(*condition_weights.TRAINING_COLUMNS)
    )
    writer = Output(spark, output)
    weights_df = writer.publish(
        "condition_weights", condition_weights.fit_weights(examples_df)
    )
    metrics_df = weights_df.filter("term = 'intercept'").selectExpr(
        "hcc_version", "support AS examples", "rmse"
    )
    writer.publish("condition_weights_fit", metrics_df)
    return weights_df.drop("rmse")


def condition_segments(
    spark: SparkSession, source: Input, output: str | None = None
) -> DataFrame:
    """Cluster people into eight segments by their conditions, and publish each segment's size and centroid."""
    persons_df = checkpoint(
        segments.get_latest_conditions(
            Reports(spark, source).people(*CONDITION_COLUMNS)
        )
    )
    profiles_df, centroids_df = segments.fit_segments(persons_df)
    Output(spark, output).publish("segment_centres", centroids_df)
    return skew_join_by_count(
        persons_df, profiles_df, segments.PROFILE_COLUMNS, "persons"
    ).selectExpr(
        "person_id",
        "version.hcc_version",
        "size(present) AS condition_count",
        "segment",
        "distance",
    )


def match_unlinked_identities(
    spark: SparkSession,
    source: Input,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Propose id changes that are missing from the crosswalk, and publish the record linkage model."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold is a probability between 0 and 1")
    reports = Reports(spark, source)
    roster_df = reports.staged("raw_assigned", *identity_matching.ROSTER_COLUMNS)
    records_df, crosswalk_df = run_concurrently(
        spark,
        [
            lambda: checkpoint(identity_matching.build_identity_records(roster_df)),
            lambda: reports.crosswalk,
        ],
    )
    ids_df = checkpoint(resolve_person_ids(records_df, crosswalk_df))
    value_counts_df = checkpoint(identity_matching.count_field_values(ids_df))
    model_df = Output(spark, output).publish(
        "identity_model", identity_matching.fit_match_model(ids_df, value_counts_df)
    )
    weights = identity_matching.MatchWeights(model_df)
    pairs_df = identity_matching.generate_candidate_pairs(
        checkpoint(weights.of_agreeing(ids_df, value_counts_df)), weights, threshold
    )
    return identity_matching.propose_matches(
        pairs_df, weights, reports.raw("raw_crosswalk"), threshold
    )
