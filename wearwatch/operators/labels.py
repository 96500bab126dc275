"""Remaining useful life (RUL) and failure labels for run-to-failure histories, with related data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearwatch.functions.columns import finite_columns, finite_sql
from wearwatch.operators.segments import (
    SEGMENT_ORDER_WINDOW,
    deduplicate_readings,
    segment,
)
from wearwatch.policy import FAILURE_HORIZON
from wearwatch.schema import CHANNELS, READING_KEY


def add_labels(readings_df: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Add `rul`, the number of cycles until `last_cycle`, and `failure`, which is 1 when `rul <= horizon`."""
    rul_sql = "bigint(last_cycle) - cycle"
    return readings_df.selectExpr(
        "*", f"int({rul_sql}) AS rul", f"int({rul_sql} <= {horizon}) AS failure"
    )


def build_labelled_readings(
    telemetry_df: DataFrame,
    channels: Sequence[str] = (),
    horizon: int = FAILURE_HORIZON,
) -> DataFrame:
    """Return deduplicated readings with the finite values of `channels`, plus `last_cycle`, `rul` and `failure`.

    A unit's highest cycle is treated as its failure, so this is only valid for complete run-to-failure histories.
    """
    return add_labels(
        deduplicate_readings(
            telemetry_df.selectExpr(*READING_KEY, *finite_columns(channels))
        ),
        horizon,
    )


def audit_units(telemetry_df: DataFrame) -> DataFrame:
    """Check each unit for duplicates, missing cycles and incomplete readings, which distort labels and rolling features."""
    is_incomplete_sql = " OR ".join(
        f"{finite_sql(channel)} IS NULL" for channel in CHANNELS
    )
    segments_df = (
        telemetry_df.select(
            *READING_KEY,
            segment(),
            expr(f"if({is_incomplete_sql}, cycle, NULL) AS incomplete_cycle"),
        )
        .groupBy("unit_id", "segment")
        .agg(
            expr("count(*) AS delivered_rows"),
            expr("sort_array(collect_set(cycle)) AS cycles"),
            expr("size(collect_set(incomplete_cycle)) AS incomplete_readings"),
        )
        .selectExpr(
            "* EXCEPT (cycles)",
            "size(cycles) AS readings",
            "array_min(cycles) AS first_cycle",
            "array_max(cycles) AS last_cycle",
            "array_max(transform(cycles, (cycle, place) -> cycle - get(cycles, place - 1) - 1)) AS gap_inside",
        )
        .selectExpr(
            "*",
            f"bigint(first_cycle) - lag(last_cycle) {SEGMENT_ORDER_WINDOW} - 1 AS gap_before",
        )
    )
    units_df = segments_df.groupBy("unit_id").agg(
        expr("sum(delivered_rows) AS delivered_rows"),
        expr("sum(readings) AS readings"),
        expr("min(first_cycle) AS first_cycle"),
        expr("max(last_cycle) AS last_cycle"),
        expr(
            "1L + max(last_cycle) - min(first_cycle) - sum(readings) AS missing_cycles"
        ),
        expr("max(greatest(gap_inside, gap_before, 0)) AS longest_gap"),
        expr("sum(incomplete_readings) AS incomplete_readings"),
    )
    is_clean_sql = "first_cycle = 1 AND delivered_rows = readings AND missing_cycles = 0 AND incomplete_readings = 0"
    return units_df.selectExpr("*", f"{is_clean_sql} AS is_clean")
