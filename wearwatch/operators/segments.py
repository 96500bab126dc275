"""Skew-resistant partitioning and sorting of each unit's readings by cycle.

A test rig can account for a third of all rows, so readings are never partitioned by unit alone. They are split into
*segments* of 4,096 cycles, and a typical unit's history fits in one. For the few that do not, a scan of the keys finds
the unit's last cycle and the *lookback rows* that each segment needs from earlier ones for its trailing windows. The
wide rows are then shuffled once, by unit and segment.

`cycle` is a 32-bit integer, so a segment has at most 4,096 readings and a unit at most 2**20 segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    collect_set,
    count,
    explode,
    expr,
    shiftright,
    size,
    sort_array,
)

from wearwatch.functions.batches import to_vector
from wearwatch.operators import keyed
from wearwatch.runtime import collect_bounded
from wearwatch.schema import READING_KEY

SEGMENT_BITS = 12
SEGMENT_KEY = ("unit_id", "segment")

# If duplicates push a segment above this many rows, it is deduplicated map-side before the shuffle.
MAX_SEGMENT_ROWS = 16 << SEGMENT_BITS

# Use these windows only on tables with one row per segment, never on readings.
UNIT_WINDOW = "OVER (PARTITION BY unit_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
SEGMENT_ORDER_WINDOW = "OVER (PARTITION BY unit_id ORDER BY segment)"


def segment(cycle: str = "cycle") -> Column:
    """Return the segment number for a reading's cycle."""
    return shiftright(cycle, SEGMENT_BITS).alias("segment")


class UnitLookup:
    """A narrow lookup table with one row per unit, for skew-resistant joins to readings."""

    def __init__(self, units_df: DataFrame):
        self._lookup = keyed.Lookup(units_df, ["unit_id"])

    def attach(
        self, df: DataFrame, how: str = "inner", cycle: str = "cycle"
    ) -> DataFrame:
        """Join the lookup's columns to `df` on `unit_id`."""
        return self._lookup.join(df, segment(cycle), how)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep only the rows whose unit is in the lookup (semi join)."""
        return self.attach(df, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Keep only the rows whose unit is not in the lookup (anti join)."""
        return self.attach(df, "left_anti")


def partition_and_sort_readings(
    df: DataFrame, lookback: int = 0, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by unit and cycle, partition by segment, sort by cycle and add the unit's `last_cycle`.

    Rows with the same key are assumed to be identical, unless `version_cols` is given to select the latest one.
    With a `lookback`, each segment is prefixed with at least that many of the unit's earlier readings, if available.
    These lookback rows are flagged as `borrowed`; `previous_cycle` is then correct for every other row.
    """
    output_cols = [name for name in df.columns if name not in version_cols]
    index_df = _build_segment_index(df, lookback)
    collected_index = collect_bounded(index_df, keyed.MAX_BROADCAST_ROWS)

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            keyed.get_latest_per_key(input_df, READING_KEY, version_cols)
            if version_cols
            else input_df.dropDuplicates(list(READING_KEY))
        )

    if collected_index is None:
        df = deduplicate(df)
    else:
        index_df = broadcast(
            df.sparkSession.createDataFrame(collected_index, index_df.schema)
        )
    segmented_df = df.select("*", segment()).join(index_df, list(SEGMENT_KEY), "left")
    if collected_index is not None and to_vector(collected_index, "crowded").any():
        segmented_df = segmented_df.filter("crowded IS NOT TRUE").unionByName(
            deduplicate(segmented_df.filter("crowded"))
        )
    if lookback:
        target_segments_sql = (
            "if(cycle >= tail_from, array_append(borrowers, segment), array(segment))"
        )
        segmented_df = segmented_df.withColumn(
            "segment", explode(expr(target_segments_sql))
        )

    order_by = ", ".join(["cycle", *(f"{name} DESC" for name in version_cols)])
    segment_window = f"PARTITION BY unit_id, segment ORDER BY {order_by}"
    full_segment_window = (
        f"{segment_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return segmented_df.selectExpr(
        *output_cols,
        "segment",
        f"segment != shiftright(cycle, {SEGMENT_BITS}) AS borrowed",
        f"lag(cycle) OVER ({segment_window}) AS previous_cycle",
        f"coalesce(last_cycle, max(cycle) OVER ({full_segment_window})) AS last_cycle",
    ).filter("previous_cycle IS DISTINCT FROM cycle")


def deduplicate_readings(df: DataFrame) -> DataFrame:
    """Deduplicate readings by unit and cycle, and add the unit's `last_cycle`."""
    return partition_and_sort_readings(df).drop("segment", "borrowed", "previous_cycle")


def _build_segment_index(df: DataFrame, lookback: int) -> DataFrame:
    """Return one row for each segment that exceeds `MAX_SEGMENT_ROWS` or belongs to a multi-segment unit.

    A segment's last `lookback` readings, starting at cycle `tail_from`, are to be replicated to the segments listed in
    `borrowers`: the later segments with fewer than `lookback` readings in between.
    """
    cycles_desc = sort_array(collect_set("cycle"), asc=False)
    segment_stats_df = df.groupBy("unit_id", segment()).agg(
        (count("*") > MAX_SEGMENT_ROWS).alias("crowded"),
        F.max("cycle").alias("top_cycle"),
        size(cycles_desc).alias("readings"),
        array_min(F.slice(cycles_desc, 1, lookback)).alias("tail_from"),
    )
    index_df = segment_stats_df.selectExpr(
        "*",
        f"max(top_cycle) {UNIT_WINDOW} AS last_cycle",
        f"count(*) {UNIT_WINDOW} AS segments",
        f"sum(readings) {SEGMENT_ORDER_WINDOW} AS readings_so_far",
        f"lead(segment) {SEGMENT_ORDER_WINDOW} AS next_segment",
    ).filter("segments > 1 OR crowded")
    frame = f"RANGE BETWEEN CURRENT ROW AND {lookback - 1} FOLLOWING"
    overlap_window = f"PARTITION BY unit_id ORDER BY readings_so_far {frame}"
    lookback_exprs = (
        [
            "tail_from",
            f"collect_list(next_segment) OVER ({overlap_window}) AS borrowers",
        ]
        if lookback
        else []
    )
    return index_df.selectExpr(*SEGMENT_KEY, "crowded", "last_cycle", *lookback_exprs)
