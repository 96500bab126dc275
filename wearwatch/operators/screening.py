"""Feature selection: drop channels with missing values and sensors with low variance."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, shiftright, when, zeroifnull

from wearwatch.errors import InvalidInputError
from wearwatch.functions.columns import dispersion_sql
from wearwatch.operators.reshape import collect_summary, summarize_all_columns
from wearwatch.operators.segments import deduplicate_readings
from wearwatch.policy import MIN_VARIANCE
from wearwatch.runtime import run_concurrently
from wearwatch.schema import (
    CHANNELS,
    READING_KEY,
    SENSORS,
    SETTINGS,
    deviation_column,
    mean_column,
)

log = logging.getLogger(__name__)

MISSING_COUNT_AGG = "count(*) - count(value) AS missing"
VARIANCE_AGG = f"{dispersion_sql('var_samp')} AS variance"


@dataclass(frozen=True)
class FeatureSet:
    """The settings and sensors that features are built from. Defaults to all of them."""

    settings: tuple[str, ...] = SETTINGS
    sensors: tuple[str, ...] = SENSORS

    @classmethod
    def behind(cls, features: Sequence[str]) -> "FeatureSet":
        """Return the channels required to build a stored list of features."""
        if unknown := sorted(set(features) - set(cls().features)):
            raise InvalidInputError(
                f"These features cannot be built from telemetry: {', '.join(unknown)}."
            )
        sensors = (
            name
            for name in SENSORS
            if mean_column(name) in features or deviation_column(name) in features
        )
        return cls(tuple(name for name in SETTINGS if name in features), tuple(sensors))

    @property
    def means(self) -> tuple[str, ...]:
        """Names of the rolling mean columns."""
        return tuple(map(mean_column, self.sensors))

    @property
    def deviations(self) -> tuple[str, ...]:
        """Names of the rolling standard deviation columns."""
        return tuple(map(deviation_column, self.sensors))

    @property
    def measures(self) -> tuple[str, ...]:
        """All feature names except `cycle`, which is also part of the reading key."""
        return (*self.settings, *self.means, *self.deviations)

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names in model input order."""
        return ("cycle", *self.measures)

    @property
    def dropped(self) -> tuple[str, ...]:
        """Names of the excluded channels."""
        return tuple(
            name for name in CHANNELS if name not in self.settings + self.sensors
        )


def verdict(channel_col: str, min_variance: float = MIN_VARIANCE) -> Column:
    """Classify a channel as 'has_missing', 'low_variance' or 'kept' by its name, `missing` count and `variance`."""
    is_low_variance = ~col(channel_col).isin(*SETTINGS) & (
        col("variance") < min_variance
    )
    return (
        when(col("missing") > 0, "has_missing")
        .when(is_low_variance, "low_variance")
        .otherwise("kept")
        .alias("verdict")
    )


def screen_channels(
    telemetry: DataFrame, min_variance: float = MIN_VARIANCE
) -> DataFrame:
    """Compute each channel's missing count, variance and verdict over the deduplicated readings."""
    stats_df = summarize_all_columns(
        deduplicate_readings(telemetry),
        CHANNELS,
        MISSING_COUNT_AGG,
        VARIANCE_AGG,
        name="channel",
    )
    missing_count = zeroifnull("missing").alias("missing")
    return stats_df.select(
        "channel", missing_count, "variance", verdict("channel", min_variance)
    )


def select_features(
    telemetry: DataFrame, min_variance: float = MIN_VARIANCE
) -> FeatureSet:
    """Select the channels that `screen_channels` keeps, avoiding a shuffle of the readings where possible.

    Duplicates cannot hide a missing value, and their count bounds their effect on the variance. Plain scans therefore
    decide nearly every sensor; only those whose bounds straddle the threshold are recomputed on deduplicated readings.
    """
    max_deviation_agg = (
        "greatest(max(value) - avg(value), avg(value) - min(value)) AS reach"
    )
    channel_stats, duplicate_stats = run_concurrently(
        telemetry.sparkSession,
        lambda: collect_summary(
            telemetry, CHANNELS, MISSING_COUNT_AGG, VARIANCE_AGG, max_deviation_agg
        ),
        lambda: _count_duplicates(telemetry),
    )
    dropped = {name for name, stats in channel_stats.items() if stats.missing}
    if duplicate_stats.readings > 1:
        bounds = {
            name: compute_variance_bounds(channel_stats[name], duplicate_stats)
            for name in SENSORS
            if name not in dropped
        }
        dropped.update(
            name for name, (_, high) in bounds.items() if high < min_variance
        )
        if borderline := [
            name for name, (low, high) in bounds.items() if low < min_variance <= high
        ]:
            exact_stats = collect_summary(
                telemetry.dropDuplicates(list(READING_KEY)), borderline, VARIANCE_AGG
            )
            dropped.update(
                name for name in borderline if exact_stats[name].variance < min_variance
            )

    feature_set = FeatureSet(
        *(
            tuple(name for name in names if name not in dropped)
            for names in (SETTINGS, SENSORS)
        )
    )
    log.info(
        "Dropped for missing values or low variance: %s",
        ", ".join(feature_set.dropped) or "nothing",
    )
    return feature_set


def _count_duplicates(telemetry: DataFrame) -> Row:
    """Return the counts of total `rows` and distinct `readings`, and an upper bound on the `copies` of any reading.

    Each cycle sets one bit in a bitmap covering 64 of its unit's cycles, so tasks shuffle bitmaps instead of rows.
    """
    bucket_counts_df = telemetry.groupBy("unit_id", shiftright("cycle", 6)).agg(
        expr("count(*) AS rows"),
        expr("bit_count(bit_or(shiftleft(1L, cycle & 63))) AS readings"),
    )
    total_aggs = (
        "sum(rows) AS rows",
        "coalesce(sum(readings), 0) AS readings",
        "max(rows - readings) + 1 AS copies",
    )
    return bucket_counts_df.selectExpr(*total_aggs).collect()[0]


def compute_variance_bounds(stats: Row, duplicate_stats: Row) -> tuple[float, float]:
    """Return lower and upper bounds on a channel's variance after deduplication, given its statistics over all rows.

    Deduplication cannot increase the sum of squared deviations. It divides the sum by at most the number of copies,
    and reduces it by at most what the duplicates would contribute if each had the maximum deviation from the mean.
    """
    sum_squares = stats.variance * (duplicate_stats.rows - 1)
    num_duplicates = duplicate_stats.rows - duplicate_stats.readings
    max_reduction = (
        num_duplicates
        * stats.reach
        * stats.reach
        * duplicate_stats.rows
        / duplicate_stats.readings
    )
    min_sum_squares = max(
        sum_squares / duplicate_stats.copies, sum_squares - max_reduction
    )
    return min_sum_squares / (duplicate_stats.readings - 1), sum_squares / (
        duplicate_stats.readings - 1
    )
