"""Exploratory analysis jobs: unit lifetimes, class balance, and healthy versus near-failure sensor readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import correlation, distributions, signals, trajectories
from wearwatch.operators.labels import build_labelled_readings
from wearwatch.operators.screening import select_features
from wearwatch.runtime import checkpoint
from wearwatch.schema import SETTINGS
from wearwatch.sources.releases import publish
from wearwatch.sources.text import read_histories


def _read_selected_sensor_readings(
    spark: SparkSession, source: str, also: Sequence[str] = ()
) -> tuple[DataFrame, Sequence[str]]:
    """Return labelled readings for the selected sensors and any extra columns in `also`, plus the sensor names."""
    telemetry = read_histories(spark, source)
    sensors = select_features(telemetry).sensors
    return build_labelled_readings(telemetry, (*also, *sensors)), sensors


def class_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count healthy and near-failure readings to show the class imbalance."""
    return distributions.class_shares(
        build_labelled_readings(read_histories(spark, source))
    )


def rul_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram of remaining useful life with 50 equal-width bins."""
    return distributions.remaining_life_histogram(read_histories(spark, source))


def sensor_readings_long(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot histories to one row per reading and selected sensor, labelled as healthy or near failure."""
    return distributions.long_readings(*_read_selected_sensor_readings(spark, source))


def sensor_box_stats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per selected sensor and class, and publish the outliers."""
    labelled, sensors = _read_selected_sensor_readings(spark, source)
    labelled = checkpoint(labelled)
    with publish(spark, output) as release:
        box_stats = release.write(
            "box_stats", distributions.box_statistics(labelled, sensors)
        )
        release.write(
            "outliers", distributions.outlying_readings(labelled, sensors, box_stats)
        )
    return box_stats


def approx_sensor_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each selected sensor's quartiles by class, with a relative rank error of at most 0.001."""
    return distributions.estimated_quartiles(
        *_read_selected_sensor_readings(spark, source)
    )


def median_shift_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank selected sensors by the absolute difference between their exact healthy and near-failure medians."""
    labelled, sensors = _read_selected_sensor_readings(spark, source)
    return distributions.rank_median_shifts(
        distributions.class_medians(labelled, sensors), sensors
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the selected sensors with each other and with the failure label, one row per ordered pair."""
    labelled, sensors = _read_selected_sensor_readings(spark, source)
    return correlation.correlate(labelled, [*sensors, "failure"])


def failure_correlation_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank selected sensors by their absolute Pearson correlation with the failure label."""
    labelled, sensors = _read_selected_sensor_readings(spark, source)
    return correlation.rank_correlations(
        correlation.failure_correlations(labelled, sensors), sensors
    )


def operating_condition_effects(spark: SparkSession, source: str) -> DataFrame:
    """Compare healthy and near-failure means within each operating condition to isolate the effect of wear."""
    return signals.compute_condition_effects(
        *_read_selected_sensor_readings(spark, source, also=SETTINGS)
    )


def first_unit_trajectories(spark: SparkSession, source: str) -> DataFrame:
    """Return the monitored sensors' full time series for the ten units with the lowest IDs."""
    telemetry = read_histories(spark, source)
    return trajectories.unit_trajectories(
        telemetry, trajectories.first_units(telemetry)
    )


def life_fraction_trajectories(spark: SparkSession, source: str) -> DataFrame:
    """Return each unit's s11 by life fraction (0 to 1), so that units with different lifetimes are comparable."""
    return trajectories.life_fractions(read_histories(spark, source))


def sample_units(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sample ten units for inspection, weighted towards long lifetimes, and publish their s11 by life fraction."""
    sampled_units, sampled_trajectories = trajectories.sample_lives(
        read_histories(spark, source)
    )
    with publish(spark, output) as release:
        return release.write_all(
            draws=sampled_units, trajectories=sampled_trajectories
        )["draws"]


def sensor_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compute the change in each monitored sensor between each unit's first and last reading."""
    return trajectories.life_trends(read_histories(spark, source))


def degradation_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute each selected sensor's fleet-wide mean trajectory across twenty life stages."""
    telemetry = read_histories(spark, source)
    return trajectories.stage_curves(telemetry, select_features(telemetry).sensors)


def failure_window_contrast(spark: SparkSession, source: str) -> DataFrame:
    """Compare each unit's sensor level and volatility in the failure window with the rest of its history."""
    telemetry = read_histories(spark, source)
    return signals.compute_window_contrast(
        telemetry, select_features(telemetry).sensors
    )


def feature_separation(spark: SparkSession, source: str) -> DataFrame:
    """Compare each sensor's raw value, rolling mean and rolling standard deviation by univariate AUC."""
    telemetry = read_histories(spark, source)
    return signals.compute_signal_separation(
        telemetry, select_features(telemetry).sensors
    )


def stealth_failures(spark: SparkSession, source: str) -> DataFrame:
    """Flag units that failed with normal sensor levels but high volatility, which level thresholds would miss."""
    telemetry = read_histories(spark, source)
    return signals.detect_volatility_only_units(
        telemetry, select_features(telemetry).sensors
    )
