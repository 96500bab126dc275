"""Jobs that compute feature importances and attributions for the stored tree models.

Attributions are exact Shapley values computed without background data: in log-odds for the boosted model, and in
probability for the forest. The `models` parameter works as in the scoring jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wearwatch.operators import explain
from wearwatch.operators.features import history_features
from wearwatch.operators.sampling import sample_for_explanation
from wearwatch.operators.screening import FeatureSet
from wearwatch.plans.scoring import build_history_inputs, build_live_inputs
from wearwatch.runtime import checkpoint, create_local_df
from wearwatch.schema import READING_KEY
from wearwatch.sources.model_store import load_models
from wearwatch.sources.tables import read_table
from wearwatch.sources.text import read_histories


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank features by mean split gain in the boosted model, and flag those used in reports and what-if scenarios."""
    tables = (
        read_table(spark, source, table) for table in ("tree_nodes", "model_features")
    )
    return explain.gain_importance(*tables).drop("ordinal")


def boosted_attributions(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute feature attributions of the boosted model's log-odds for every historical reading."""
    model_set = load_models(spark, models or source, ["boosted"])
    return explain.attribute(
        build_history_inputs(spark, source, model_set), model_set, "boosted"
    )


def forest_attributions(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute feature attributions of the forest's failure probability for every current live reading."""
    model_set = load_models(spark, models or source, ["forest"])
    return explain.attribute(
        build_live_inputs(spark, source, model_set), model_set, "forest"
    )


def attribution_importance(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Rank features by mean absolute attribution over all histories, grouping those outside the top nine as `other`."""
    model_set = load_models(spark, models or source, ["boosted"])
    attributions = explain.attribute(
        build_history_inputs(spark, source, model_set), model_set, "boosted", keep=()
    )
    return explain.merge_tail(
        explain.mean_attributions(attributions, model_set.scaler.features)
    )


def sampled_attribution_importance(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Estimate each feature's mean absolute attribution from a sample of 500 readings.

    Sampling uses only the key columns, and features are built only for the units in the sample.
    """
    model_set = load_models(spark, models or source, ["boosted"])
    telemetry = read_histories(spark, source)
    features = model_set.scaler.features
    sampled_keys = (
        sample_for_explanation(telemetry.select(*READING_KEY).distinct())
        .drop("draw")
        .collect()
    )
    unit_histories = telemetry.filter(
        col("unit_id").isin(sorted({row.unit_id for row in sampled_keys}))
    )
    keys_df = create_local_df(spark, sampled_keys, "unit_id bigint, cycle int")
    feature_set = FeatureSet.behind(features)
    readings = history_features(unit_histories, feature_set).select(
        *READING_KEY, *feature_set.measures
    )
    sample = readings.join(broadcast(keys_df), list(READING_KEY), "left_semi")
    means = explain.mean_attributions(
        explain.attribute(sample, model_set, "boosted", keep=()), features
    )
    return means.selectExpr("feature", "int(explained) AS sampled", "mean_abs_phi")


def attribution_beeswarm(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Pair each live reading's attributions with its feature values, for the top nine features across the fleet."""
    model_set = load_models(spark, models or source, ["boosted"])
    features = model_set.scaler.features
    passthrough_cols = list(dict.fromkeys([*READING_KEY, *features]))
    attributions = explain.attribute(
        build_live_inputs(spark, source, model_set),
        model_set,
        "boosted",
        passthrough_cols,
    )
    return explain.beeswarm(checkpoint(attributions), features)


def top_drivers(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Count how often each feature is the top contributor to a boosted model prediction, by class and direction."""
    model_set = load_models(spark, models or source, ["boosted"])
    readings = build_history_inputs(spark, source, model_set)
    diagnoses = explain.diagnose(
        readings, model_set, "boosted", "boosted", ["unit_id", "failure"]
    )
    return explain.count_top_features(diagnoses)
