"""Wear analysis of raw sensor signals: normalisation by operating condition, drift onset detection and PCA."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    median,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wearwatch.functions.columns import array_of, double_sql, fast_round
from wearwatch.models.scaler import Scaler
from wearwatch.operators.correlation import correlate
from wearwatch.operators.keyed import Lookup
from wearwatch.operators.reshape import melt, column_name_at
from wearwatch.operators.scaling import (
    CENTER_AGG,
    SPREAD_AGG,
    fit_scaler,
    scale_features,
)
from wearwatch.operators.segments import segment
from wearwatch.operators.signals import CONDITION_EXPRS, condition_columns
from wearwatch.policy import RANK_DECIMALS
from wearwatch.schema import READING_KEY

# Minimum fraction of the sensor variance that the leading principal components must explain.
EXPLAINED_VARIANCE_TARGET = 0.95

# Target number of values sorted per task during onset detection, regardless of the session's shuffle partition count.
ONSET_VALUES_PER_TASK = 250_000

_CONDITION_SALT_BUCKETS = 4096
_ORIGIN_ROWS = 101
_SERIES_SEGMENT_KEY = ["unit_id", "ordinal", "segment"]


def normalise_by_condition(labelled: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute each sensor's z-score, `z_<sensor>`, against the healthy readings of the same operating condition.

    The z-score is null if the value, condition or healthy baseline is missing. The input is scanned twice, so it
    should be materialised.
    """
    # Shift each sensor by a typical value to avoid losing precision when its mean is large relative to its spread.
    offsets = (
        labelled.limit(_ORIGIN_ROWS)
        .agg(*(zeroifnull(median(name)) for name in sensors))
        .first()
    )
    shifted_cols = (
        (col(name) - offset).alias(name) for name, offset in zip(sensors, offsets)
    )
    shifted_df = labelled.select(
        *READING_KEY, "failure", *condition_columns(), *shifted_cols
    )
    healthy_df = melt(
        shifted_df.filter("failure = 0 AND setting_1 IS NOT NULL"),
        sensors,
        list(CONDITION_EXPRS),
    )
    sensor_stats_df = healthy_df.groupBy(*CONDITION_EXPRS, "ordinal").agg(
        expr(CENTER_AGG), expr(SPREAD_AGG)
    )
    baselines_df = sensor_stats_df.groupBy(*CONDITION_EXPRS).agg(
        sort_array(collect_list(struct("ordinal", "center", "spread"))).alias(
            "baseline"
        )
    )
    salt = pmod(F.hash(*READING_KEY), lit(_CONDITION_SALT_BUCKETS))
    joined_df = Lookup(baselines_df, list(CONDITION_EXPRS), width=len(sensors)).join(
        shifted_df, salt, "left"
    )
    z_score_template = "({1} - baseline[{0}].center) / baseline[{0}].spread AS z_{1}"
    return joined_df.selectExpr(
        *READING_KEY,
        "failure",
        *CONDITION_EXPRS,
        *(z_score_template.format(*sensor) for sensor in enumerate(sensors)),
    )


def detect_drift_onsets(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Find the onset cycle that best fits `level + slope * max(0, cycle - onset)` for each unit and sensor.

    Each candidate's least-squares fit is derived from five suffix sums, so one backward pass evaluates all of them.
    The sums are computed within each segment and offset by the totals of later segments. Ties go to the earliest
    onset; a series that is constant or has fewer than three values has no onset. `readings` must be deduplicated, and
    should be materialised because it is scanned more than once.
    """
    values_df = melt(
        readings.select("*", segment()),
        sensors,
        [*READING_KEY, "segment", "last_cycle"],
    ).filter("value IS NOT NULL")
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(readings.count() * len(sensors) / ONSET_VALUES_PER_TASK)
    )
    repartitioned_df = values_df.repartition(num_partitions, *_SERIES_SEGMENT_KEY)
    centred_df = repartitioned_df.join(
        _compute_segment_suffix_sums(values_df).hint("merge"), _SERIES_SEGMENT_KEY
    ).selectExpr("*", "double(top) - cycle AS u", "value - mean AS y")
    suffix_window = (
        f"OVER (PARTITION BY {', '.join(_SERIES_SEGMENT_KEY)} ORDER BY cycle DESC)"
    )
    terms = {"n": "1", "u": "u", "uu": "u * u", "y": "y", "uy": "u * y"}
    suffix_sums = (
        f"later_{name} + sum({term}) {suffix_window} AS sum_{name}"
        for name, term in terms.items()
    )
    # u is the distance to the series' last cycle (`top`), so a later value's hinge term is the onset's u minus its own.
    fits_df = centred_df.selectExpr("*", *suffix_sums).selectExpr(
        "*",
        "sum_n * u - sum_u AS hinge",
        "u * sum_y - sum_uy AS covariation",
        "try_divide(covariation, sum_n * u * u - 2 * u * sum_u + sum_uu - hinge * hinge / readings) AS slope",
        "if(readings > 2 AND varies AND u > 0, try_divide(slope * covariation, variation), NULL) AS explained",
    )
    fit_struct = expr(
        "struct(cycle AS onset_cycle, last_cycle - cycle AS lead_cycles, mean - slope * hinge / readings AS level, "
        "slope, explained)"
    )
    rank_key = when(
        col("explained").isNotNull(),
        struct(fast_round("explained", RANK_DECIMALS), "u"),
    )
    best_fits_df = fits_df.groupBy("unit_id", "ordinal", "readings").agg(
        max_by(fit_struct, rank_key).alias("best")
    )
    return best_fits_df.select(
        "unit_id", column_name_at(sensors).alias("sensor"), "readings", "best.*"
    )


def _compute_segment_suffix_sums(values_df: DataFrame) -> DataFrame:
    """For each segment of a series, compute the series-level statistics and the sums over all later segments.

    In the sums, u is the distance to the series' last cycle (`top`) and y is the deviation from the series `mean`.
    """
    moment_aggs = (
        "count(*) AS n",
        "max(cycle) AS last",
        "avg(cycle) AS mid",
        "var_pop(cycle) AS cycle_variance",
        "min(value) AS low",
        "max(value) AS high",
        "avg(value) AS own_mean",
        "var_pop(value) AS variance",
        "covar_pop(cycle, value) AS covariance",
    )
    series_window = "PARTITION BY unit_id, ordinal"
    segment_stats_df = (
        values_df.groupBy(*_SERIES_SEGMENT_KEY)
        .agg(*map(expr, moment_aggs))
        .selectExpr(
            "*",
            f"sum(n) OVER ({series_window}) AS readings",
            f"max(last) OVER ({series_window}) AS top",
            f"sum(n * own_mean) OVER ({series_window}) / sum(n) OVER ({series_window}) AS mean",
            f"max(high) OVER ({series_window}) > min(low) OVER ({series_window}) AS varies",
        )
    )
    later_segments_window = f"OVER ({series_window} ORDER BY segment DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    term_means = {
        "n": "1",
        "u": "u",
        "uu": "u * u + cycle_variance",
        "y": "y",
        "uy": "u * y - covariance",
    }
    return segment_stats_df.selectExpr(
        "*", "top - mid AS u", "own_mean - mean AS y"
    ).selectExpr(
        *_SERIES_SEGMENT_KEY,
        "readings",
        "top",
        "mean",
        "varies",
        f"sum(n * (variance + y * y)) OVER ({series_window}) AS variation",
        *(
            f"coalesce(sum(n * ({mean})) {later_segments_window}, 0) AS later_{name}"
            for name, mean in term_means.items()
        ),
    )


@dataclass(frozen=True, eq=False)
class Components:
    """PCA of standardised sensors: one `loadings` row per component, by descending explained variance (`shares`)."""

    scaler: Scaler
    loadings: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, readings: DataFrame, sensors: Sequence[str]) -> "Components":
        """Fit PCA on materialised readings of non-constant sensors with no missing values.

        Returns no components if there are no sensors or fewer than two readings. Only the sensors' correlation matrix
        is collected. Signs are chosen so that each component's largest absolute loading is positive.
        """
        if not sensors or readings.limit(2).count() < 2:
            return cls(
                Scaler((), np.empty(0), np.empty(0)), np.empty((0, 0)), np.empty(0)
            )
        correlations = {
            (left, right): value
            for left, right, value in correlate(readings, sensors).collect()
        }
        variances, eigenvectors = np.linalg.eigh(
            [[correlations[left, right] for right in sensors] for left in sensors]
        )
        variances = variances[::-1].clip(0)
        loadings = eigenvectors.T[::-1]
        max_indices = (
            np.abs(loadings).round(RANK_DECIMALS).argmax(axis=1, keepdims=True)
        )
        signs = np.sign(np.take_along_axis(loadings, max_indices, axis=1))
        return cls(
            fit_scaler(readings, sensors), loadings * signs, variances / variances.sum()
        )

    def project(
        self, labelled: DataFrame, variance_target: float = EXPLAINED_VARIANCE_TARGET
    ) -> DataFrame:
        """Project readings onto the fewest components that explain `variance_target` of the variance.

        Returns each reading's component `scores` and its squared reconstruction error as `residual`.
        """
        cumulative_variance = self.shares.cumsum()
        num_components = min(
            int(np.searchsorted(cumulative_variance.round(12), variance_target)) + 1,
            len(cumulative_variance),
        )
        top_loadings = self.loadings[:num_components]
        score_exprs = (
            " + ".join(
                f"{double_sql(loading)} * z[{i}]" for i, loading in enumerate(row)
            )
            for row in top_loadings
        )
        squared_norms = [
            aggregate(name, lit(0.0), lambda acc, x: acc + x * x)
            for name in ("z", "scores")
        ]
        return (
            labelled.withColumn("z", scale_features(self.scaler))
            .withColumn("scores", array_of(score_exprs))
            .select(
                *READING_KEY,
                "failure",
                lit(num_components).alias("components"),
                expr(
                    double_sql(
                        cumulative_variance[num_components - 1]
                        if num_components
                        else None
                    )
                ).alias("explained"),
                "scores",
                when(
                    lit(num_components > 0), squared_norms[0] - squared_norms[1]
                ).alias("residual"),
            )
        )
