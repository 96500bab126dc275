"""Batch what-if analysis: the failure risk of an average unit at a given cycle, with feature overrides applied.

Scenarios default to the fleet's feature means and are clamped to its ranges. Computing these takes a full scan of the
histories; to skip it, set `ranges` to the output directory of an earlier `whatif_diagnosis` run.
"""

from pyspark.sql import DataFrame, Row, SparkSession

from wearwatch.errors import InvalidInputError
from wearwatch.functions.columns import risk_band
from wearwatch.models.model_set import ModelSet
from wearwatch.operators.explain import diagnose_with_waterfalls, waterfall
from wearwatch.operators.scenarios import (
    RANGE_SCHEMA,
    fleet_ranges,
    scenario_features,
    sweep_features,
)
from wearwatch.operators.scoring import score_model
from wearwatch.operators.screening import FeatureSet
from wearwatch.plans.explanation import feature_importance
from wearwatch.runtime import run_concurrently, create_local_df
from wearwatch.sources.model_store import load_models
from wearwatch.sources.releases import get_current_release, publish
from wearwatch.sources.tables import read_table
from wearwatch.sources.text import read_histories


def _read_scenario_requests(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "scenarios").dropDuplicates(["scenario_id"])


def get_feature_ranges(
    spark: SparkSession, source: str, model_set: ModelSet, ranges: str | None = None
) -> list[Row]:
    """Return each model feature's historical range and mean, loaded from `ranges` if given and computed otherwise."""
    if ranges is None:
        return fleet_ranges(
            read_histories(spark, source), FeatureSet.behind(model_set.scaler.features)
        )
    saved_ranges = (
        get_current_release(spark, ranges)
        .read("feature_ranges")
        .sort("ordinal")
        .collect()
    )
    if missing_features := sorted(
        set(model_set.scaler.features) - {row.feature for row in saved_ranges}
    ):
        raise InvalidInputError(
            f"{ranges} has no ranges for {', '.join(missing_features)}."
        )
    return saved_ranges


def _get_all_and_adjustable_ranges(
    spark: SparkSession,
    source: str,
    models: str,
    model_set: ModelSet,
    ranges: str | None,
) -> tuple[list[Row], list[Row]]:
    """Return the ranges of all features and of the subset that a request may override."""
    all_ranges, adjustable_features = run_concurrently(
        spark,
        lambda: get_feature_ranges(spark, source, model_set, ranges),
        lambda: {
            row.feature
            for row in feature_importance(spark, models)
            .filter("is_adjustable")
            .collect()
        },
    )
    return all_ranges, [row for row in all_ranges if row.feature in adjustable_features]


def build_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Build a full feature row per request from the fleet means, with overrides clamped to each feature's range."""
    return scenario_features(
        _read_scenario_requests(spark, source),
        fleet_ranges(read_histories(spark, source)),
    )


def attribution_waterfall(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    ranges: str | None = None,
) -> DataFrame:
    """Build each scenario's waterfall from the forest's base value to its prediction, largest contribution first."""
    model_set = load_models(spark, models or source, ["forest"])
    scenarios = scenario_features(
        _read_scenario_requests(spark, source),
        get_feature_ranges(spark, source, model_set, ranges),
    )
    return waterfall(scenarios, model_set, "forest", ["scenario_id"])


def whatif_diagnosis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    ranges: str | None = None,
) -> DataFrame:
    """Score each request with the boosted model and report its top contributing feature according to the forest.

    Only the boosted model's five most important features can be overridden. Publishes those features, the ranges of
    all features, the diagnoses, and each scenario's waterfall.
    """
    model_set = load_models(spark, models or source, ["boosted", "forest"])
    all_ranges, adjustable_ranges = _get_all_and_adjustable_ranges(
        spark, source, models or source, model_set, ranges
    )
    scenarios = scenario_features(
        _read_scenario_requests(spark, source), all_ranges, adjustable_ranges
    )
    diagnoses_df, waterfalls_df = diagnose_with_waterfalls(
        scenarios, model_set, "boosted", "forest", ["scenario_id", "cycle"]
    )
    with publish(spark, output) as release:
        return release.write_all(
            feature_ranges=create_local_df(spark, all_ranges, RANGE_SCHEMA).coalesce(1),
            adjustable_features=create_local_df(
                spark, adjustable_ranges, RANGE_SCHEMA
            ).coalesce(1),
            diagnoses=diagnoses_df,
            waterfalls=waterfalls_df.drop("cycle"),
        )["diagnoses"]


def whatif_sensitivity(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    ranges: str | None = None,
) -> DataFrame:
    """Compute each request's risk while sweeping one adjustable feature at a time across its range.

    Each of the five features takes five evenly spaced values from the fleet's minimum to maximum (1 to 400 for
    `cycle`), with the others held at their requested values. This shows how close a scenario is to the next risk band.
    """
    model_set = load_models(spark, models or source, ["boosted"])
    all_ranges, adjustable_ranges = _get_all_and_adjustable_ranges(
        spark, source, models or source, model_set, ranges
    )
    swept_scenarios = sweep_features(
        scenario_features(
            _read_scenario_requests(spark, source), all_ranges, adjustable_ranges
        ),
        adjustable_ranges,
    )
    scored_df = score_model(
        swept_scenarios,
        model_set,
        "boosted",
        ["scenario_id", "feature", "step", "amount"],
    )
    return scored_df.select("*", risk_band())
