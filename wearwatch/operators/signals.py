"""Model-free analysis of whether sensor level or sensor volatility indicates an upcoming failure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, floor, when

from wearwatch.functions.columns import (
    array_of,
    double_sql,
    finite_sql,
    fast_round,
    dispersion_sql,
)
from wearwatch.operators.features import history_features
from wearwatch.operators.metrics import compute_exact_auc, compute_threshold_counts
from wearwatch.operators.reshape import collect_summary, melt, column_name_at, summarize
from wearwatch.operators.screening import FeatureSet
from wearwatch.runtime import checkpoint

SIGNALS = ("raw", "roll_mean", "roll_std")

# Signals are rounded to this many decimals so that ties do not depend on floating-point summation order.
SIGNAL_DECIMALS = 6

# An operating condition is identified by these three expressions, each rounded to the nearest integer.
CONDITION_EXPRS = {
    "setting_1": "op_setting_1",
    "setting_2_tenths": "10 * op_setting_2",
    "setting_3": "op_setting_3",
}


def _build_signal_features(
    telemetry: DataFrame, sensors: Sequence[str], raw: Sequence[str] = ()
) -> tuple[DataFrame, FeatureSet]:
    feature_set = FeatureSet((), tuple(sensors))
    return (
        history_features(telemetry, feature_set, raw).select(
            "unit_id", "failure", *raw, *feature_set.measures
        ),
        feature_set,
    )


def compute_window_contrast(telemetry: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Average the rolling mean and rolling standard deviation per unit, class and sensor."""
    features_df, feature_set = _build_signal_features(telemetry, sensors)
    with_deviations_df = features_df.withColumn(
        "deviations", array_of(feature_set.deviations)
    )
    grouped = melt(
        with_deviations_df, feature_set.means, ["unit_id", "failure", "deviations"]
    ).groupBy("unit_id", "failure", "ordinal")
    return grouped.agg(
        column_name_at(feature_set.sensors).alias("sensor"),
        expr("count(*) AS readings"),
        expr("avg(value) AS avg_roll_mean"),
        expr("avg(deviations[ordinal]) AS avg_roll_std"),
    ).drop("ordinal")


def compute_signal_separation(
    telemetry: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Compute the exact univariate AUC of each sensor's raw value, rolling mean and rolling standard deviation."""
    features_df, feature_set = _build_signal_features(telemetry, sensors, raw=sensors)
    values_df = melt(
        features_df,
        [*feature_set.sensors, *feature_set.means, *feature_set.deviations],
        ["failure"],
    )
    threshold_counts_df = compute_threshold_counts(
        values_df.withColumn("value", fast_round("value", SIGNAL_DECIMALS)),
        ["ordinal"],
        "value",
    )
    return compute_exact_auc(threshold_counts_df, ["ordinal"]).select(
        column_name_at(feature_set.sensors * len(SIGNALS)).alias("sensor"),
        column_name_at(
            [signal for signal in SIGNALS for _ in feature_set.sensors]
        ).alias("signal"),
        "auc",
        expr("greatest(auc, 1 - auc) AS separation"),
    )


def detect_volatility_only_units(
    telemetry: DataFrame, sensors: Sequence[str], num_sigmas: float = 3.0
) -> DataFrame:
    """Count each unit's near-failure readings whose level or volatility is an outlier against the healthy baseline.

    `is_stealth` flags units that have only volatility outliers, which thresholds on sensor level would miss.
    """
    features_df, feature_set = _build_signal_features(telemetry, sensors)
    features_df = checkpoint(features_df)
    baseline_aggs = ("avg(value) AS mean", f"{dispersion_sql('stddev_samp')} AS spread")
    baseline = collect_summary(
        features_df.filter("failure = 0"), feature_set.measures, *baseline_aggs
    )

    def count_outliers(columns: Sequence[str], two_sided: bool) -> Column:
        conditions = ["false"]
        for name in columns:
            if name in baseline and baseline[name].spread:
                deviation = f"{name} - {double_sql(baseline[name].mean)}"
                distance = f"abs({deviation})" if two_sided else deviation
                conditions.append(
                    f"{distance} > {double_sql(num_sigmas * baseline[name].spread)}"
                )
        return count_if(expr(" OR ".join(conditions)))

    by_unit = features_df.filter("failure = 1").groupBy("unit_id")
    counts_df = by_unit.agg(
        count("*").alias("window_readings"),
        count_outliers(feature_set.means, two_sided=True).alias("off_level_readings"),
        count_outliers(feature_set.deviations, two_sided=False).alias(
            "volatile_readings"
        ),
    )
    return counts_df.selectExpr(
        "*", "volatile_readings > 0 AND off_level_readings = 0 AS is_stealth"
    )


def condition_columns() -> list[Column]:
    """Return the rounded `CONDITION_EXPRS` columns, all null if any setting is missing or non-finite."""
    has_all_settings = expr(
        " AND ".join(
            f"{finite_sql(setting)} IS NOT NULL" for setting in CONDITION_EXPRS.values()
        )
    )
    return [
        when(has_all_settings, floor(expr(setting) + 0.5)).alias(name)
        for name, setting in CONDITION_EXPRS.items()
    ]


def add_condition_columns(readings: DataFrame) -> DataFrame:
    """Add the `CONDITION_EXPRS` columns and drop readings with a missing or non-finite setting."""
    return readings.select("*", *condition_columns()).dropna(
        subset=list(CONDITION_EXPRS)
    )


def compute_condition_effects(labelled: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute healthy and near-failure sensor means for each operating condition."""
    healthy_value = "if(failure = 0, value, NULL)"
    return summarize(
        add_condition_columns(labelled),
        sensors,
        "count_if(failure = 0) AS healthy_readings",
        "count_if(failure = 1) AS failing_readings",
        f"avg({healthy_value}) AS healthy_mean",
        "avg(if(failure = 1, value, NULL)) AS failing_mean",
        f"{dispersion_sql('stddev_samp', healthy_value)} AS healthy_deviation",
        by=list(CONDITION_EXPRS),
    )
