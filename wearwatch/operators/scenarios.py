"""Feature rows for what-if requests, built from fleet means with overrides clamped to the observed fleet range."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, inline

from wearwatch.functions.columns import array_of, double_sql, finite_sql
from wearwatch.operators.features import profile_features
from wearwatch.operators.screening import FeatureSet
from wearwatch.policy import DEFAULT_SCENARIO_CYCLE, SCENARIO_CYCLE_RANGE

RANGE_SCHEMA = (
    "feature string, ordinal int, min_value double, max_value double, mean_value double"
)


def fleet_ranges(
    telemetry: DataFrame, feature_set: FeatureSet = FeatureSet()
) -> list[Row]:
    """Collect each feature's `min_value`, `max_value` and `mean_value` over all readings (at most 46 rows)."""
    return sorted(
        profile_features(telemetry, feature_set).collect(), key=lambda row: row.ordinal
    )


def scenario_features(
    requests: DataFrame, ranges: Sequence[Row], adjustable: Sequence[Row] | None = None
) -> DataFrame:
    """Build one row of unscaled features per request. This is a plain projection, so it also works on streams.

    Each feature defaults to its fleet mean. The last override with an exact name match and a finite amount replaces
    the default, clamped to the fleet range. If `adjustable` is given, only those features can be overridden. `cycle`
    always comes from the request's own `cycle` column.
    """

    def build_value_sql(stats: Row) -> str:
        low, high, mean = map(
            double_sql, (stats.min_value, stats.max_value, stats.mean_value)
        )
        if stats.mean_value is None or (
            adjustable is not None and stats not in adjustable
        ):
            return mean
        override_sql = (
            f"get(amounts, int(array_position(names, '{stats.feature}')) - 1)"
        )
        return f"least(greatest(coalesce({override_sql}, {mean}), {low}), {high})"

    min_cycle, max_cycle = SCENARIO_CYCLE_RANGE
    latest_first_sql = (
        f"reverse(filter(overrides, entry -> {finite_sql('entry.amount')} IS NOT NULL))"
    )
    overrides_df = requests.selectExpr(
        "*",
        f"{latest_first_sql}.feature AS names",
        f"{latest_first_sql}.amount AS amounts",
    )
    return overrides_df.selectExpr(
        "scenario_id",
        f"least(greatest(coalesce(cycle, {DEFAULT_SCENARIO_CYCLE}), {min_cycle}), {max_cycle}) AS cycle",
        *(
            f"{build_value_sql(stats)} AS {stats.feature}"
            for stats in ranges
            if stats.feature != "cycle"
        ),
    )


def sweep_features(
    scenarios: DataFrame, ranges: Sequence[Row], num_steps: int = 5
) -> DataFrame:
    """Expand each scenario to one row per observed `feature` and `step`, setting that feature to `amount`.

    Amounts are evenly spaced over the feature's range. `cycle` uses the range allowed in requests instead.
    """
    sweep_ranges = {
        stats.feature: (stats.min_value, stats.max_value)
        for stats in ranges
        if stats.mean_value is not None
    }
    if any(stats.feature == "cycle" for stats in ranges):
        sweep_ranges["cycle"] = SCENARIO_CYCLE_RANGE
    grid_points = (
        f"struct('{feature}', {step}, {double_sql(amount)})"
        for feature, bounds in sweep_ranges.items()
        for step, amount in enumerate(np.linspace(*bounds, num_steps))
    )
    variants_df = scenarios.select(
        "*",
        inline(
            array_of(grid_points, "struct<feature: string, step: int, amount: double>")
        ),
    )
    return variants_df.withColumns(
        {name: expr(f"if(feature = '{name}', amount, {name})") for name in sweep_ranges}
    )
