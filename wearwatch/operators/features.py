"""Rolling sensor features: the trailing means and standard deviations used as model inputs."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wearwatch.functions.batches import PACKED_COLUMN, packed, to_vector, unpack_matrix
from wearwatch.functions.rolling import rows_since_start, compute_rolling_stats
from wearwatch.operators.feature_rows import FeatureBatches, FeatureRows
from wearwatch.operators.labels import add_labels
from wearwatch.operators.reshape import summarize_all_columns
from wearwatch.operators.screening import FeatureSet
from wearwatch.operators.segments import (
    SEGMENT_BITS,
    SEGMENT_KEY,
    partition_and_sort_readings,
)
from wearwatch.policy import FAILURE_HORIZON, ROLLING_WINDOW
from wearwatch.schema import (
    BIGINT,
    DOUBLE,
    INT,
    READING_KEY,
    MESSAGE_ORDER,
    deviation_column,
    mean_column,
    build_schema,
)

KEY_NOT_NULL = "unit_id IS NOT NULL AND cycle IS NOT NULL"


def rolling_stats(
    df: DataFrame,
    sensors: Sequence[str],
    raw: Sequence[str] = (),
    dedup_order: Sequence[str] = (),
    window: int = ROLLING_WINDOW,
    latest_only: bool = False,
) -> FeatureRows:
    """Deduplicate readings and compute each sensor's rolling mean and sample standard deviation.

    The result also includes the unit's `last_cycle` and the `raw` channels. Both statistics use the finite values in
    the current reading and the unit's previous `window - 1` readings. The mean is null if there are no values, and the
    standard deviation is 0 if there are fewer than two. `dedup_order` picks the latest among duplicates; see
    `partition_and_sort_readings`. With `latest_only`, only each unit's highest cycle is computed.
    """
    channels = list(dict.fromkeys([*sensors, *raw]))
    readings_df = partition_and_sort_readings(
        df.select(*READING_KEY, *dedup_order, packed(channels)), window - 1, dedup_order
    )
    if latest_only:
        readings_df = _select_latest_readings(readings_df, window)
    is_output_row = expr("cycle = last_cycle" if latest_only else "NOT borrowed")
    return FeatureRows(
        rows=readings_df.withColumn("wanted", is_output_row).sortWithinPartitions(
            *SEGMENT_KEY, "cycle"
        ),
        features=[
            "cycle",
            *raw,
            *map(mean_column, sensors),
            *map(deviation_column, sensors),
        ],
        inputs=[*SEGMENT_KEY, "cycle", "wanted", PACKED_COLUMN],
        derives=partial(
            _compute_rolling_batches,
            sensors=len(sensors),
            raw=[channels.index(name) for name in raw],
            window=window,
        ),
    )


def _select_latest_readings(sorted_df: DataFrame, num_readings: int) -> DataFrame:
    lead_sql = f"lead(cycle, {num_readings}) OVER (PARTITION BY unit_id, segment ORDER BY cycle)"
    last_segments_df = sorted_df.filter(
        f"segment = shiftright(last_cycle, {SEGMENT_BITS})"
    )
    return last_segments_df.selectExpr("*", f"{lead_sql} AS beyond").filter(
        "beyond IS NULL"
    )


def _compute_rolling_batches(
    batches: Iterable[pa.RecordBatch], sensors: int, raw: list[int], window: int
) -> FeatureBatches:
    """Compute rolling features over a sorted partition, carrying trailing rows forward so windows span batches."""
    overlap = []
    for batch in batches:
        extended_batch = pa.concat_batches([*overlap, batch])
        overlap = [extended_batch.slice(max(extended_batch.num_rows - window + 1, 0))]
        channels = unpack_matrix(extended_batch)
        row_offsets = rows_since_start(
            np.array([to_vector(extended_batch, name) for name in SEGMENT_KEY])
        )
        blocks = [
            to_vector(extended_batch, "cycle")[None],
            channels[raw],
            *compute_rolling_stats(channels[:sensors], row_offsets, window),
        ]
        features = np.vstack(
            [block[:, -batch.num_rows :] for block in blocks], dtype=float
        )
        output_mask = to_vector(batch, "wanted")
        if output_mask.all():
            yield batch, features
        elif output_mask.any():
            yield batch.filter(output_mask), features.compress(output_mask, axis=1)


def history_features(
    telemetry_df: DataFrame,
    feature_set: FeatureSet,
    raw: Sequence[str] = (),
    horizon: int = FAILURE_HORIZON,
) -> FeatureRows:
    """Compute features for every reading in run-to-failure histories, with `rul`, `failure` and any `raw` sensors."""
    features = rolling_stats(
        telemetry_df, feature_set.sensors, [*feature_set.settings, *raw]
    )
    return replace(features, rows=add_labels(features.rows, horizon))


def live_features(
    messages_df: DataFrame, feature_set: FeatureSet, latest_only: bool = False
) -> FeatureRows:
    """Compute unlabelled features for units in service, using the latest version of each reading."""
    valid_df = messages_df.filter(KEY_NOT_NULL)
    return rolling_stats(
        valid_df,
        feature_set.sensors,
        feature_set.settings,
        MESSAGE_ORDER,
        latest_only=latest_only,
    )


def build_feature_table(telemetry_df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Build the labelled feature table for run-to-failure histories, using the storage schema."""
    return history_features(telemetry_df, feature_set).select(
        *feature_table_schema(feature_set).names
    )


def feature_table_schema(feature_set: FeatureSet) -> StructType:
    """Return the schema of a stored feature table."""
    return build_schema(
        unit_id=BIGINT,
        cycle=INT,
        rul=INT,
        failure=INT,
        **dict.fromkeys(feature_set.measures, DOUBLE),
    )


def pad_dropped_channels(features_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add null columns for dropped channels so that consumers get the same schema for any dataset."""
    existing_cols = set(features_df.columns)
    all_cols = feature_table_schema(FeatureSet()).names
    return features_df.selectExpr(
        *(
            name if name in existing_cols else f"double(NULL) AS {name}"
            for name in all_cols
        ),
        *extra_cols,
    )


def profile_features(telemetry_df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Return each feature's ordinal and the minimum, maximum and mean of its finite values over all readings."""
    features_df = history_features(telemetry_df, feature_set).select(
        *feature_set.features
    )
    statistics = (
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
    )
    return summarize_all_columns(
        features_df, feature_set.features, *statistics, name="feature"
    )
