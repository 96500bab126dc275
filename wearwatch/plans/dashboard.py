"""Job that computes the metrics for the fleet overview dashboard."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.operators.correlation import correlate, rank_correlations
from wearwatch.operators.distributions import (
    box_statistics,
    fleet_summary,
    rank_median_shifts,
)
from wearwatch.operators.features import feature_table_schema
from wearwatch.operators.labels import build_labelled_readings
from wearwatch.operators.screening import FeatureSet, select_features
from wearwatch.operators.trajectories import life_trends
from wearwatch.runtime import checkpoint, run_concurrently
from wearwatch.sources.releases import Release, publish
from wearwatch.sources.text import read_histories

log = logging.getLogger(__name__)

# Number of selected sensors, lowest-numbered first, whose median shifts the overview compares.
OVERVIEW_SENSORS = 5

OVERVIEW_SCHEMA = (
    "units bigint, readings bigint, positive_rows bigint, imbalance_ratio double, kept_sensors int, "
    "shift_sensor string, median_shift double, correlated_sensor string, correlation double"
)
NO_SENSOR = (None, None)


def fleet_dashboard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh the fleet overview and return one row with summary counts and top sensors by shift and correlation.

    Publishes the per-unit trends, the box plot statistics, the medians by status, the correlation matrix and the shape
    of the feature table.
    """
    telemetry = read_histories(spark, source)
    feature_set = select_features(telemetry)
    labelled = checkpoint(build_labelled_readings(telemetry, feature_set.sensors))
    with publish(spark, output) as release:
        counts, top_shift, top_correlation, _ = run_concurrently(
            spark,
            *(
                partial(task, labelled, feature_set, release)
                for task in (
                    _counts,
                    _get_largest_median_shift,
                    _get_strongest_correlation,
                )
            ),
            partial(release.write, "sensor_trends", life_trends(telemetry)),
        )
        return release.write_rows(
            "headlines", [(*counts, *top_shift, *top_correlation)], OVERVIEW_SCHEMA
        )


def _counts(labelled: DataFrame, chosen: FeatureSet, release: Release) -> tuple:
    (summary,) = fleet_summary(labelled).collect()
    shape = (summary.readings, len(feature_table_schema(chosen)))
    log.info("The feature table has %d rows and %d columns.", *shape)
    release.write_rows("table_shape", [shape], "rows bigint, columns int")
    return *summary, len(chosen.sensors)


def _get_largest_median_shift(
    labelled: DataFrame, chosen: FeatureSet, release: Release
) -> tuple:
    box_stats = release.write("box_stats", box_statistics(labelled, chosen.sensors))
    medians = release.write(
        "status_medians", rank_median_shifts(box_stats, chosen.sensors)
    )
    overview_medians = medians.filter(
        col("sensor").isin(list(chosen.sensors[:OVERVIEW_SENSORS]))
    )
    return (
        overview_medians.orderBy("shift_rank").select("sensor", "median_shift").first()
        or NO_SENSOR
    )


def _get_strongest_correlation(
    labelled: DataFrame, chosen: FeatureSet, release: Release
) -> tuple:
    matrix = release.write(
        "correlations", correlate(labelled, [*chosen.sensors, "failure"])
    )
    label_correlations = matrix.filter(
        "var_b = 'failure' AND var_a != var_b"
    ).withColumnRenamed("var_a", "sensor")
    strongest = rank_correlations(label_correlations, chosen.sensors).filter(
        "strength_rank = 1"
    )
    return strongest.select("sensor", "correlation").first() or NO_SENSOR
