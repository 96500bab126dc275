"""Batch scoring of run-to-failure histories and in-service units with saved models.

`models` is the output directory of a training job, or a data directory with the model tables; it defaults to `source`.
The saved feature list determines which features are built. No feature selection or refitting takes place.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wearwatch.functions.columns import fast_round
from wearwatch.models.model_set import NETWORK_MODELS, TREE_MODELS, ModelSet
from wearwatch.operators.alerts import find_first_warnings, compute_risk_profile
from wearwatch.operators.explain import diagnose
from wearwatch.operators.feature_rows import FeatureRows
from wearwatch.operators.features import KEY_NOT_NULL, history_features, live_features
from wearwatch.operators.metrics import (
    compute_threshold_counts,
    compute_roc_points,
    build_scorecard,
)
from wearwatch.operators.scoring import score_model, score_models
from wearwatch.operators.screening import FeatureSet
from wearwatch.operators.signals import CONDITION_EXPRS, add_condition_columns
from wearwatch.policy import RANK_DECIMALS
from wearwatch.schema import READING_KEY, SETTINGS
from wearwatch.sources.model_store import load_all_models, load_models, save_models
from wearwatch.sources.releases import publish
from wearwatch.sources.tables import read_table
from wearwatch.sources.text import read_histories


def build_history_inputs(
    spark: SparkSession, source: str, model_set: ModelSet
) -> FeatureRows:
    """Return the labelled historical readings with the features the models require."""
    return history_features(
        read_histories(spark, source), FeatureSet.behind(model_set.scaler.features)
    )


def build_live_inputs(
    spark: SparkSession, source: str, model_set: ModelSet, latest_only: bool = False
) -> FeatureRows:
    """Return the current readings of in-service units with the features the models require."""
    messages_df = read_table(spark, source, "live_readings")
    return live_features(
        messages_df, FeatureSet.behind(model_set.scaler.features), latest_only
    )


def score_tree_models(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Score every historical reading with the saved decision tree, random forest and boosted trees."""
    model_set = load_models(spark, models or source, TREE_MODELS)
    return score_models(build_history_inputs(spark, source, model_set), model_set)


def score_network_models(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Score every historical reading with the saved logistic regression and neural network."""
    model_set = load_models(spark, models or source, NETWORK_MODELS)
    return score_models(build_history_inputs(spark, source, model_set), model_set)


def evaluate_saved_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Evaluate the saved classifiers on unseen labelled histories and publish their scorecards and ROC points."""
    model_set = load_all_models(spark, models or source)
    scored_df = score_models(
        build_history_inputs(spark, source, model_set), model_set, ["failure"]
    )
    threshold_counts_df = compute_threshold_counts(
        scored_df.withColumn("probability", fast_round("probability", RANK_DECIMALS))
    )
    scorecards_df = build_scorecard(threshold_counts_df).withColumnRenamed(
        "scored", "readings"
    )
    with publish(spark, output) as release:
        return release.write_all(
            scorecards=scorecards_df, roc_points=compute_roc_points(threshold_counts_df)
        )["scorecards"]


def metrics_by_condition(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Evaluate the boosted model per operating condition to check whether any condition masks wear."""
    model_set = load_models(spark, models or source, ["boosted"])
    feature_set = replace(
        FeatureSet.behind(model_set.scaler.features), settings=SETTINGS
    )
    feature_rows = history_features(read_histories(spark, source), feature_set)
    scored_df = add_condition_columns(
        score_model(feature_rows, model_set, "boosted", ["failure", *SETTINGS])
    )
    threshold_counts_df = compute_threshold_counts(
        scored_df.withColumn("probability", fast_round("probability", RANK_DECIMALS)),
        list(CONDITION_EXPRS),
    )
    return build_scorecard(
        threshold_counts_df, list(CONDITION_EXPRS)
    ).withColumnRenamed("scored", "readings")


def risk_by_remaining_life(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Aggregate the boosted model's risk by remaining life over the last 100 cycles to check the warning horizon."""
    model_set = load_models(spark, models or source, ["boosted"])
    return compute_risk_profile(
        score_model(
            build_history_inputs(spark, source, model_set),
            model_set,
            "boosted",
            ["rul"],
        )
    )


def warning_lead_time(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Backtest the boosted model on each failed unit, reporting its warning lead time and premature alert count."""
    model_set = load_models(spark, models or source, ["boosted"])
    feature_rows = build_history_inputs(spark, source, model_set)
    return find_first_warnings(
        score_model(feature_rows, model_set, "boosted", [*READING_KEY, "last_cycle"])
    )


def reload_and_score_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Publish the models, reload them from that release alone, and score each in-service unit's latest reading."""
    with publish(spark, output) as release:
        save_models(release, load_all_models(spark, models or source))
    deployed_models = load_all_models(spark, release.path)
    predictions_df = score_models(
        build_live_inputs(spark, source, deployed_models, latest_only=True),
        deployed_models,
    )
    return predictions_df.select(
        "unit_id", "model", "cycle", "probability", "prediction"
    )


def diagnose_live_units(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Compute the boosted model's score, risk band and explanation for every current reading of in-service units.

    Publishes the diagnoses and a quarantine table of messages with a null `unit_id` or `cycle`.
    """
    model_set = load_models(spark, models or source, ["boosted"])
    messages_df = read_table(spark, source, "live_readings")
    feature_rows = live_features(
        messages_df, FeatureSet.behind(model_set.scaler.features)
    )
    diagnoses_df = diagnose(
        feature_rows, model_set, "boosted", "boosted", [*READING_KEY, "last_cycle"]
    )
    diagnoses_df = diagnoses_df.withColumn(
        "is_latest", expr("cycle = last_cycle")
    ).drop("last_cycle", "percent")
    with publish(spark, output) as release:
        return release.write_all(
            diagnoses=diagnoses_df,
            quarantine=messages_df.filter(f"NOT ({KEY_NOT_NULL})"),
        )["diagnoses"]
