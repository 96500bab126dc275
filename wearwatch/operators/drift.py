"""Feature drift between the training history and live data from units in service."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    first,
    greatest,
    percentile_approx,
    when,
)

from wearwatch.functions.columns import array_of, double_sql, fast_round
from wearwatch.operators.reshape import melt
from wearwatch.runtime import create_local_df, materialize

# Each dataset's distribution is approximated by this many quantiles, each with a rank error of at most a tenth of the
# quantile spacing. This keeps the error in the KS statistic below 0.002.
NUM_QUANTILES = 1000
VALUE_DECIMALS = 7
RANGE_TOLERANCE = 1e-6

_REPORT_SCHEMA = (
    "feature string, history_values bigint, live_values bigint, live_missing bigint, history_mean double, "
    "live_mean double, outside_range bigint, distance double"
)


def compute_feature_drift(
    history_df: DataFrame, live_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's historical and live distributions.

    Reports the count and mean of each dataset's finite values, the number of live values that are missing or outside
    the historical range, and the Kolmogorov-Smirnov distance (the largest gap between the two empirical CDFs).
    Only sketches and sums are shuffled, in two passes; the second also corrects the rounding error of the means.
    """
    combined_df = history_df.selectExpr(*features, "false AS is_live").unionByName(
        live_df.selectExpr(*features, "true AS is_live")
    )
    melted_df = melt(materialize(combined_df), features, ["is_live"])
    quantile_levels = array_of(
        double_sql((i + 0.5) / NUM_QUANTILES) for i in range(NUM_QUANTILES)
    )
    sketch = percentile_approx(
        fast_round("value", VALUE_DECIMALS), quantile_levels, 10 * NUM_QUANTILES
    ).alias("quantiles")
    stat_exprs = (
        "count(value) AS values",
        "count_if(value IS NULL) AS missing",
        "min(value) AS low",
        "max(value) AS high",
    )
    first_pass = _aggregate_by_dataset(
        melted_df, sketch, avg("value").alias("mean"), *map(expr, stat_exprs)
    )

    def lookup_stat(is_live: bool, statistic: str):
        stat_values = (
            first_pass.get((is_live, ordinal), {}).get(statistic)
            for ordinal in range(len(features))
        )
        return array_of(map(double_sql, stat_values))[col("ordinal")]

    mean = when(col("is_live"), lookup_stat(True, "mean")).otherwise(
        lookup_stat(False, "mean")
    )
    range_excess = greatest(
        lookup_stat(False, "low") - col("value"),
        col("value") - lookup_stat(False, "high"),
    )
    out_of_range_count = F.sum((range_excess > RANGE_TOLERANCE).cast("long")).alias(
        "outside"
    )
    second_pass = _aggregate_by_dataset(
        melted_df,
        (first(mean) + avg(col("value") - mean)).alias("mean"),
        out_of_range_count,
    )

    rows = []
    for ordinal, feature in enumerate(features):
        history_stats, live_stats = (
            first_pass.get((is_live, ordinal), {})
            | second_pass.get((is_live, ordinal), {})
            for is_live in (False, True)
        )
        counts = (
            history_stats.get("values", 0),
            live_stats.get("values", 0),
            live_stats.get("missing", 0),
        )
        distance = _ks_statistic(
            history_stats.get("quantiles"), live_stats.get("quantiles")
        )
        rows.append(
            (
                feature,
                *counts,
                history_stats.get("mean"),
                live_stats.get("mean"),
                live_stats.get("outside"),
                distance,
            )
        )
    return create_local_df(history_df.sparkSession, rows, _REPORT_SCHEMA)


def _aggregate_by_dataset(
    melted_df: DataFrame, *aggregates
) -> dict[tuple[bool, int], dict]:
    rows = melted_df.groupBy("is_live", "ordinal").agg(*aggregates).collect()
    return {(row.is_live, row.ordinal): row.asDict() for row in rows}


def _ks_statistic(
    quantiles_a: list[float] | None, quantiles_b: list[float] | None
) -> float | None:
    if not quantiles_a or not quantiles_b:
        return None
    cdf_counts = [
        np.searchsorted(quantiles, quantiles_a + quantiles_b, side="right")
        for quantiles in (quantiles_a, quantiles_b)
    ]
    return float(np.abs(cdf_counts[0] - cdf_counts[1]).max() / NUM_QUANTILES)
