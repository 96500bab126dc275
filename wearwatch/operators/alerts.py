"""Maintenance alert analytics from model risk scores: risk profiles, warning lead times and critical runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, least, lit, when

from wearwatch.functions.columns import risk_band
from wearwatch.operators.segments import (
    SEGMENT_ORDER_WINDOW,
    UNIT_WINDOW,
    SEGMENT_KEY,
    segment,
)
from wearwatch.policy import CRITICAL_THRESHOLD, FAILURE_HORIZON

RISK_BANDS = ("nominal", "caution", "critical")


def compute_risk_profile(scored_df: DataFrame, rul_cap: int = 100) -> DataFrame:
    """Compute mean risk and reading counts per band, grouped by remaining useful life capped at `rul_cap`."""
    grouped = scored_df.select("*", risk_band()).groupBy(
        least("rul", lit(rul_cap)).alias("cycles_left")
    )
    return grouped.agg(
        count("*").alias("readings"),
        avg("probability").alias("mean_probability"),
        *(count_if(col("band") == band).alias(band) for band in RISK_BANDS),
    )


def find_first_warnings(
    scored_df: DataFrame,
    critical_threshold: float = CRITICAL_THRESHOLD,
    horizon: int = FAILURE_HORIZON,
) -> DataFrame:
    """Find each failed unit's first critical alert and classify the outcome as 'timely', 'early' or 'missed'."""
    is_critical = col("probability") >= critical_threshold
    within_horizon = col("last_cycle") - col("cycle") <= horizon
    first_alert = F.min(when(is_critical, col("cycle")))
    lead_time = F.max("last_cycle") - first_alert
    return scored_df.groupBy("unit_id").agg(
        F.max("last_cycle").alias("last_cycle"),
        first_alert.alias("first_alert_cycle"),
        lead_time.alias("lead_cycles"),
        count_if(is_critical & within_horizon).alias("timely_alerts"),
        count_if(is_critical & ~within_horizon).alias("early_alerts"),
        when(lead_time <= horizon, "timely")
        .when(lead_time > horizon, "early")
        .otherwise("missed")
        .alias("outcome"),
    )


def find_critical_runs(
    scored_df: DataFrame, critical_threshold: float = CRITICAL_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive critical readings; `is_open` marks a run with the unit's latest reading.

    This is a gaps-and-islands query: critical readings belong to the same run if the same number of non-critical
    readings precede them. That count is computed within each segment and offset by the preceding segments, so no
    single task has to process an entire unit.
    """
    below_threshold = col("probability") < critical_threshold
    readings_df = scored_df.select("unit_id", "cycle", "probability", segment())
    segments_df = (
        readings_df.groupBy(*SEGMENT_KEY)
        .agg(count_if(below_threshold).alias("calm"), F.max("cycle").alias("top_cycle"))
        .selectExpr(
            *SEGMENT_KEY,
            f"sum(calm) {SEGMENT_ORDER_WINDOW} - calm AS calm_before",
            f"max(top_cycle) {UNIT_WINDOW} AS latest",
        )
    )
    segment_window = Window.partitionBy(*SEGMENT_KEY).orderBy("cycle")
    critical_df = readings_df.withColumn(
        "calm_so_far", count_if(below_threshold).over(segment_window)
    ).filter(~below_threshold)
    runs = critical_df.join(segments_df, list(SEGMENT_KEY)).groupBy(
        "unit_id", expr("calm_before + calm_so_far AS run")
    )
    return runs.agg(
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        count("*").alias("readings"),
        F.max("probability").alias("peak_probability"),
        expr("max(cycle = latest) AS is_open"),
    ).drop("run")
