"""Wear analysis: normalization by operating condition, degradation onset detection and PCA."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators.labels import build_labelled_readings
from wearwatch.operators.screening import select_features
from wearwatch.operators.wear import (
    Components,
    detect_drift_onsets,
    normalise_by_condition,
)
from wearwatch.policy import MONITORED_SENSORS
from wearwatch.runtime import checkpoint
from wearwatch.schema import CHANNELS, SENSORS
from wearwatch.sources.releases import publish
from wearwatch.sources.text import read_histories


def normalize_by_condition(spark: SparkSession, source: str) -> DataFrame:
    """Convert each sensor value to a z-score relative to healthy readings under the same operating condition."""
    return normalise_by_condition(
        checkpoint(build_labelled_readings(read_histories(spark, source), CHANNELS)),
        SENSORS,
    )


def degradation_onset(spark: SparkSession, source: str) -> DataFrame:
    """Detect the cycle at which each unit's monitored sensors start to drift, and the lead time to failure."""
    return detect_drift_onsets(
        checkpoint(
            build_labelled_readings(read_histories(spark, source), MONITORED_SENSORS)
        ),
        MONITORED_SENSORS,
    )


def sensor_components(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Project every reading onto the principal components that explain 95% of the selected sensors' variance.

    Publishes the `loadings` of all components, with their explained variance ratios and per-sensor scaling parameters.
    """
    telemetry = read_histories(spark, source)
    sensors = select_features(telemetry).sensors
    labelled_df = checkpoint(build_labelled_readings(telemetry, sensors))
    components = Components.fit(labelled_df, sensors)
    loading_rows = [
        (component_number, variance_share, *sensor_fields)
        for component_number, (variance_share, loadings) in enumerate(
            zip(components.shares, components.loadings), start=1
        )
        for sensor_fields in zip(
            sensors, loadings, components.scaler.center, components.scaler.spread
        )
    ]
    with publish(spark, output) as release:
        schema = "component int, variance_share double, sensor string, loading double, center double, spread double"
        release.write_rows("loadings", loading_rows, schema)
    return components.project(labelled_df)
