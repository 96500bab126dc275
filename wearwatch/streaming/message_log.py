"""Persist the live feed's messages and look up the history affected by each new micro-batch.

A correction can arrive arbitrarily late and changes the features of later readings, so any range of a unit's history
may be needed again. As streaming state that would be one unbounded value per unit, so two tables are kept instead.
`units` has one row per unit with its latest readings, which is enough to process in-order messages. The `messages`
log is read only for late messages, and only for the cycles around them. Its older files are sorted by unit and cycle,
so Parquet statistics allow the rest to be skipped.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from wearwatch.operators.feature_rows import FeatureRows
from wearwatch.operators.features import KEY_NOT_NULL, live_features, rolling_stats
from wearwatch.operators.keyed import broadcast_if_small, get_latest_per_key
from wearwatch.operators.screening import FeatureSet
from wearwatch.operators.segments import (
    SEGMENT_BITS,
    SEGMENT_KEY,
    UnitLookup,
    partition_and_sort_readings,
    segment,
)
from wearwatch.policy import ROLLING_WINDOW
from wearwatch.runtime import checkpoint, collect_bounded, run_concurrently
from wearwatch.schema import (
    BIGINT,
    CHANNEL_TYPES,
    INT,
    READING_KEY,
    MESSAGE_ORDER,
    TIMESTAMP,
    mean_column,
    build_schema,
)
from wearwatch.sources import files
from wearwatch.sources.stored_table import StoredTable
from wearwatch.streaming.feed import StreamSpec, Pace, read_table_stream, run_streams

MESSAGE_SCHEMA = build_schema(
    unit_id=BIGINT, cycle=INT, received_at=TIMESTAMP, message_id=BIGINT, **CHANNEL_TYPES
)
UNIT_STATE_SCHEMA = build_schema(
    unit_id=BIGINT, segments=ArrayType(INT), tail=ArrayType(MESSAGE_SCHEMA)
)

# Limits on the number of units and distinct cycle ranges inlined into a pushdown filter.
MAX_FILTER_UNITS = 10_000
MAX_FILTER_RANGES = 32


def run_message_stream(
    spark: SparkSession,
    source: str,
    output: str,
    trigger_config: Pace,
    process_batch: Callable[["LoggedBatch"], None],
) -> None:
    """Stream the live feed into the tables in `output`, calling `process_batch` to update the caller's own tables."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = LoggedBatch(spark, output, batch_df, batch_id)
        run_concurrently(spark, batch.store_units, partial(process_batch, batch))

    run_streams(
        trigger_config,
        StreamSpec(
            read_table_stream(spark, source, "live_readings", trigger_config),
            write_batch,
            output,
        ),
    )


class CycleRanges:
    """The min-to-max cycle range of each unit in `keys`, optionally restricted to the units in `among`."""

    def __init__(self, keys: DataFrame, among: DataFrame | None = None):
        self._ranges = keys.groupBy("unit_id").agg(
            F.min("cycle").alias("since"), F.max("cycle").alias("until")
        )
        if among is not None:
            self._ranges = self._ranges.join(among, "unit_id", "left_semi")
        self._listed = collect_bounded(self._ranges, MAX_FILTER_UNITS)
        if self._listed is not None:
            self._ranges = keys.sparkSession.createDataFrame(
                self._listed, self._ranges.schema
            )

    @cached_property
    def units(self) -> UnitLookup:
        """A lookup of each unit's `since` and `until` cycle bounds."""
        return UnitLookup(self._ranges)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter rows to the cycle ranges. If there are no ranges, nothing is scanned."""
        in_range_df = self.units.attach(df.filter(self._scan_filter())).filter(
            "cycle BETWEEN since AND until"
        )
        return in_range_df.drop("since", "until")

    def _scan_filter(self) -> str:
        if self._listed is None:
            return "true"
        units_by_range, offset_mask = defaultdict(list), (1 << SEGMENT_BITS) - 1
        for unit_id, since, until in zip(*self._listed.to_pydict().values()):
            units_by_range[
                f"cycle BETWEEN {since & ~offset_mask} AND {until | offset_mask}"
            ].append(f"{unit_id}L")
        if len(units_by_range) > MAX_FILTER_RANGES:
            units_by_range = {
                "true": [
                    unit_id
                    for unit_ids in units_by_range.values()
                    for unit_id in unit_ids
                ]
            }
        return (
            " OR ".join(
                f"{predicate} AND unit_id IN ({', '.join(ids)})"
                for predicate, ids in units_by_range.items()
            )
            or "false"
        )


class LoggedBatch:
    """A micro-batch and the history it affects. Creating one appends its latest message per reading to the log.

    A message is *late* if its cycle is at or below the highest cycle its unit sent in earlier batches.
    """

    def __init__(
        self, spark: SparkSession, output: str, messages_df: DataFrame, batch_id: int
    ):
        self.number = batch_id
        self._log = StoredTable(
            spark, files.join(output, "messages"), MESSAGE_SCHEMA, sorted_by=READING_KEY
        )
        self._units = StoredTable(
            spark, files.join(output, "units"), UNIT_STATE_SCHEMA, ["unit_id"]
        )
        self._log.merge(
            get_latest_per_key(
                messages_df.filter(KEY_NOT_NULL).selectExpr(*MESSAGE_SCHEMA.names),
                READING_KEY,
                MESSAGE_ORDER,
            ),
            batch_id,
        )
        self.arrived = self._log.read_changes(batch_id)

        batch_units_df = self.arrived.select("unit_id").distinct()
        self._known = self._units.read(
            batch_id, only=lambda df: df.join(batch_units_df, "unit_id", "left_semi")
        )
        if self._units.exists(batch_id):
            self._known = checkpoint(self._known)
        self._tails = self._known.select(inline("tail"))

    @cached_property
    def previous_ends(self) -> UnitLookup:
        """A lookup of `previous_end`, the highest cycle in earlier batches, for this batch's previously seen units."""
        return UnitLookup(
            self._known.select("unit_id", array_max("tail.cycle").alias("previous_end"))
        )

    def store_units(self) -> None:
        """Upsert the state of each unit in the batch: its non-empty segments and its latest readings."""
        latest_df = get_latest_per_key(
            get_latest_window(self._tails.unionByName(self.arrived)),
            READING_KEY,
            MESSAGE_ORDER,
        )
        tails_df = latest_df.groupBy("unit_id").agg(
            collect_list(struct(*MESSAGE_SCHEMA.names)).alias("tail")
        )
        unit_segments_df = self.arrived.select("unit_id", segment()).union(
            self._known.select("unit_id", explode("segments"))
        )
        segment_lists_df = unit_segments_df.groupBy("unit_id").agg(
            sort_array(collect_set("segment")).alias("segments")
        )
        self._units.merge(tails_df.join(segment_lists_df, "unit_id"), self.number)

    def revised_features(self, feature_set: FeatureSet) -> DataFrame:
        """Recompute features for every reading whose window includes a reading inserted or updated by this batch."""
        # Treat the `is_new` flag as a sensor: its rolling mean is positive when the window contains a new reading.
        stats = rolling_stats(
            self.context(),
            [*feature_set.sensors, "is_new"],
            feature_set.settings,
            MESSAGE_ORDER,
        )
        new_fraction_col = mean_column("is_new")
        return (
            stats.select(*READING_KEY, *feature_set.measures, new_fraction_col)
            .filter(col(new_fraction_col) > 0)
            .drop(new_fraction_col)
        )

    def latest_features(self, feature_set: FeatureSet) -> FeatureRows:
        """Return the current features at the highest cycle of each unit in the batch."""
        return live_features(
            self._tails.unionByName(self.arrived), feature_set, latest_only=True
        )

    def new_readings(self) -> DataFrame:
        """Return the reading keys that did not appear in any earlier batch."""
        return self.arrived.select(*READING_KEY).join(
            self._logged(self._late), list(READING_KEY), "left_anti"
        )

    def context(self) -> DataFrame:
        """Return the batch's messages and the earlier messages that share a rolling window with any of them."""
        advanced_units_df = (
            self.previous_ends.attach(self.arrived)
            .filter("cycle > previous_end")
            .select("unit_id")
            .distinct()
        )
        neighbour_keys_df = self.around_late.filter("shares_window")
        history_df = self._tails.join(
            advanced_units_df, "unit_id", "left_semi"
        ).unionByName(
            self._logged(neighbour_keys_df).join(
                broadcast_if_small(neighbour_keys_df), list(READING_KEY), "left_semi"
            )
        )
        return self.arrived.withColumn("is_new", lit(1.0)).unionByName(
            history_df.withColumn("is_new", lit(0.0))
        )

    @cached_property
    def around_late(self) -> DataFrame:
        """The keys from 19 readings before each late reading to 20 after. `shares_window` excludes the 20th after."""
        if self._late.isEmpty():
            return self._late.limit(0).withColumn("shares_window", lit(True))
        # Every listed segment has at least one reading, so ROLLING_WINDOW segments on each side are always enough.
        late_segments_df = self._late.groupBy("unit_id").agg(
            F.min(segment()).alias("low"), F.max(segment()).alias("high")
        )
        segments_before = f"slice(reverse(filter(segments, other -> other < low)), 1, {ROLLING_WINDOW})"
        segments_after = (
            f"slice(filter(segments, other -> other > high), 1, {ROLLING_WINDOW})"
        )
        min_cycle = (
            f"shiftleft(least(low, array_min({segments_before})), {SEGMENT_BITS})"
        )
        max_cycle = f"shiftleft(greatest(high, array_max({segments_after})), {SEGMENT_BITS}) | {(1 << SEGMENT_BITS) - 1}"
        bounds_df = late_segments_df.join(self._known, "unit_id").selectExpr(
            "unit_id", f"explode(array({min_cycle}, {max_cycle})) AS cycle"
        )

        keys_df = (
            self._logged(bounds_df)
            .selectExpr(*READING_KEY, "false AS is_late")
            .union(self._late.selectExpr(*READING_KEY, "true"))
        )
        sorted_df = partition_and_sort_readings(
            keys_df.withColumn("wins", col("is_late")), ROLLING_WINDOW, ["wins"]
        )
        cycle_window = Window.partitionBy(*SEGMENT_KEY).orderBy("cycle")
        max_offset = ROLLING_WINDOW - 1
        is_near_late, shares_window = (
            F.max("is_late").over(cycle_window.rowsBetween(-lookback, max_offset))
            for lookback in (max_offset + 1, max_offset)
        )
        flagged_df = sorted_df.select(
            *READING_KEY, is_near_late.alias("near"), shares_window.alias("shares")
        ).filter("near")
        return checkpoint(
            flagged_df.groupBy(*READING_KEY).agg(F.max("shares").alias("shares_window"))
        )

    @cached_property
    def _late(self) -> DataFrame:
        return (
            self.previous_ends.attach(self.arrived)
            .filter("cycle <= previous_end")
            .select(*READING_KEY)
        )

    def _logged(self, keys: DataFrame) -> DataFrame:
        """Read the messages from earlier batches that fall within the `CycleRanges` of the keys."""
        return (
            self.arrived.limit(0)
            if keys.isEmpty()
            else self._log.read(self.number, only=CycleRanges(keys).select)
        )


def get_latest_window(messages_df: DataFrame) -> DataFrame:
    """Return the messages for each unit's 20 highest cycles.

    Spark applies the rank limit within each task before the shuffle, so a task shuffles at most one window per unit.
    """
    recency_rank = dense_rank().over(
        Window.partitionBy("unit_id").orderBy(desc("cycle"))
    )
    return (
        messages_df.withColumn("recency", recency_rank)
        .filter(col("recency") <= ROLLING_WINDOW)
        .drop("recency")
    )
