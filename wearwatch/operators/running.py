"""Exact running totals over groups that are too large for one task.

ROC curves, quantiles and first-use numbering all need cumulative sums over a few large groups. A window partitioned
by group would process each group in a single task, so rows are range-partitioned on the sort column instead. The
per-range sums give each range its starting offset, and window functions then run within each range.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from wearwatch.functions.batches import to_vector
from wearwatch.policy import SEED
from wearwatch.runtime import materialize

RANGE_ROWS = 65_536
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 32


def add_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    amounts: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add an inclusive running total, `<amount>_so_far`, and a group total, `<amount>_total`, for each amount column.

    `order_col` must be numeric and unique within each group, as it is after grouping by it. Null group keys form their
    own group. The input is materialized so that it is evaluated only once.
    """
    rows = materialize(rows)
    direction = desc if descending else asc
    boundaries = _sample_range_boundaries(rows, order_col)
    if not boundaries:
        return _add_window_totals(rows, group_cols, direction(order_col), amounts)

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol="range",
        handleInvalid="keep",
    )
    rows = bucketizer.transform(rows).withColumn("range", col("range").cast("int"))
    range_sums_df = rows.groupBy(*group_cols, "range").agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    offsets_df = _add_window_totals(
        range_sums_df, group_cols, direction("range"), amounts
    ).selectExpr(
        f"struct({', '.join([*group_cols, 'range'])}) AS offset_key",
        *(f"{amount}_so_far - {amount} AS {amount}_so_far" for amount in amounts),
        *(f"{amount}_total" for amount in amounts),
    )
    range_window = (
        Window.partitionBy(*group_cols, "range")
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{amount}_so_far": col(f"{amount}_so_far") + F.sum(amount).over(range_window)
        for amount in amounts
    }
    join_condition = [
        col(name).eqNullSafe(col("offset_key")[name]) for name in (*group_cols, "range")
    ]
    return (
        rows.join(offsets_df, join_condition)
        .withColumns(running_totals)
        .drop("range", "offset_key")
    )


def _add_window_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_order: Column,
    amounts: Sequence[str],
) -> DataFrame:
    """Add running and group totals with a plain window, for groups of at most `RANGE_ROWS` rows or `MAX_RANGES` ranges."""
    window = Window.partitionBy(*group_cols).orderBy(sort_order)
    frame_ends = {"so_far": Window.currentRow, "total": Window.unboundedFollowing}
    sums = [
        F.sum(amount)
        .over(window.rowsBetween(Window.unboundedPreceding, end))
        .alias(f"{amount}_{suffix}")
        for amount in amounts
        for suffix, end in frame_ends.items()
    ]
    return rows.select("*", *sums)


def _sample_range_boundaries(rows: DataFrame, order_col: str) -> list[float]:
    """Sample boundaries for ranges of about `RANGE_ROWS` rows. They affect only load balancing, never the totals."""
    row_count = rows.count()
    num_ranges = min(math.ceil(row_count / RANGE_ROWS), MAX_RANGES)
    if num_ranges <= 1:
        return []
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count)
    sample = to_vector(
        rows.select(col(order_col).cast("double"))
        .sample(fraction=fraction, seed=SEED)
        .toArrow(),
        order_col,
    )
    sample = sample[np.isfinite(sample)]
    return (
        np.unique(
            np.quantile(sample, np.arange(1, num_ranges) / num_ranges, method="lower")
        ).tolist()
        if sample.size
        else []
    )
