"""Features, risk scores and alerts for in-service units, updated as late and corrected messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wearwatch.functions.columns import risk_band, risk_percent
from wearwatch.operators.alerts import find_critical_runs
from wearwatch.operators.scoring import score_model
from wearwatch.operators.screening import FeatureSet
from wearwatch.runtime import checkpoint, new_scratch_path
from wearwatch.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    READING_KEY,
    STRING,
    build_schema,
)
from wearwatch.sources import files
from wearwatch.sources.model_store import load_models
from wearwatch.sources.stored_table import StoredTable
from wearwatch.streaming.feed import Pace
from wearwatch.streaming.message_log import LoggedBatch, CycleRanges, run_message_stream

ALL_SENSORS = FeatureSet(settings=())
ALERT_KEY = ["unit_id", "first_cycle"]

FEATURES_SCHEMA = build_schema(
    unit_id=BIGINT, cycle=INT, **dict.fromkeys(ALL_SENSORS.measures, DOUBLE)
)
STATUS_SCHEMA = build_schema(
    unit_id=BIGINT,
    readings=BIGINT,
    cycle=INT,
    probability=DOUBLE,
    percent=DOUBLE,
    band=STRING,
)
SCORES_SCHEMA = build_schema(unit_id=BIGINT, cycle=INT, probability=DOUBLE)
ALERTS_SCHEMA = build_schema(
    unit_id=BIGINT,
    first_cycle=INT,
    last_cycle=INT,
    readings=BIGINT,
    peak_probability=DOUBLE,
    is_open=BOOLEAN,
)


def stream_rolling_features(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain rolling sensor features per current reading. A late or corrected reading also updates the next 19."""
    output = output or new_scratch_path(spark, "output")
    features_table = StoredTable(
        spark, files.join(output, "features"), FEATURES_SCHEMA, READING_KEY
    )

    def process_batch(batch: LoggedBatch) -> None:
        features_table.merge(batch.revised_features(ALL_SENSORS), batch.number)

    run_message_stream(spark, source, output, pace, process_batch)
    return features_table.read()


def stream_unit_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a status table with the boosted model's risk score for each in-service unit's latest reading."""
    output = output or new_scratch_path(spark, "output")
    model_set = load_models(spark, models or source, ["boosted"])
    feature_set = FeatureSet.behind(model_set.scaler.features)
    status_table = StoredTable(
        spark, files.join(output, "status"), STATUS_SCHEMA, ["unit_id"]
    )

    def process_batch(batch: LoggedBatch) -> None:
        latest_scores_df = score_model(
            batch.latest_features(feature_set), model_set, "boosted"
        )
        previous_counts_df = status_table.read(
            before=batch.number, only=batch.previous_ends.restrict
        ).select("unit_id", "readings")
        increments_df = batch.new_readings().selectExpr("unit_id", "1L AS readings")
        counts_df = (
            previous_counts_df.unionByName(increments_df)
            .groupBy("unit_id")
            .agg(F.sum("readings").alias("readings"))
        )
        status_table.merge(
            latest_scores_df.join(counts_df, "unit_id").select(
                "*", risk_percent(), risk_band()
            ),
            batch.number,
        )

    run_message_stream(spark, source, output, pace, process_batch)
    return status_table.read()


def stream_critical_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one alert per run of consecutive critical readings. Late messages may merge, split or retract alerts."""
    output = output or new_scratch_path(spark, "output")
    model_set = load_models(spark, models or source, ["boosted"])
    feature_set = FeatureSet.behind(model_set.scaler.features)
    scores_table = StoredTable(
        spark, files.join(output, "scores"), SCORES_SCHEMA, READING_KEY
    )
    alerts_table = StoredTable(
        spark, files.join(output, "alerts"), ALERTS_SCHEMA, ALERT_KEY
    )

    def process_batch(batch: LoggedBatch) -> None:
        scores_table.merge(
            score_model(batch.revised_features(feature_set), model_set, "boosted"),
            batch.number,
        )
        _update_alerts(alerts_table, scores_table, batch)

    run_message_stream(spark, source, output, pace, process_batch)
    return alerts_table.read()


def _update_alerts(
    alerts_table: StoredTable, scores_table: StoredTable, batch: LoggedBatch
) -> None:
    """Recompute the alerts affected by the batch, leaving the rest unchanged.

    Historical scores are read only for units with late messages. For other units, an open alert is represented by a
    single critical reading during run detection, and its remaining reading count is added back afterwards.
    """
    affected_keys_df = batch.around_late.select(*READING_KEY).union(
        batch.arrived.select(*READING_KEY)
    )
    existing_alerts_df = CycleRanges(affected_keys_df).units.attach(
        alerts_table.read(before=batch.number), cycle="first_cycle"
    )
    affected_alerts_df = checkpoint(
        existing_alerts_df.filter(
            "first_cycle <= until AND (last_cycle >= since OR is_open)"
        )
    )
    continued_alerts_df = affected_alerts_df.filter("last_cycle < since")

    range_keys_df = affected_keys_df.union(
        affected_alerts_df.selectExpr(
            "unit_id", "explode(array(first_cycle, last_cycle))"
        )
    )
    recompute_ranges = CycleRanges(
        range_keys_df, among=batch.around_late.select("unit_id").distinct()
    )
    changed_scores_df = scores_table.read_changes(batch.number)
    unchanged_scores_df = scores_table.read(
        before=batch.number, only=recompute_ranges.select
    ).join(changed_scores_df, list(READING_KEY), "left_anti")
    runs_df = find_critical_runs(
        changed_scores_df.union(unchanged_scores_df).union(
            continued_alerts_df.select(*ALERT_KEY, "peak_probability")
        )
    )

    carryover_df = continued_alerts_df.selectExpr(
        *ALERT_KEY, "last_cycle", "readings - 1", "peak_probability", "false"
    )
    agg_exprs = (
        F.sum(name) if name == "readings" else F.max(name)
        for name in ALERTS_SCHEMA.names[len(ALERT_KEY) :]
    )
    merged_runs_df = checkpoint(
        runs_df.union(carryover_df)
        .groupBy(*ALERT_KEY)
        .agg(*agg_exprs)
        .toDF(*ALERTS_SCHEMA.names)
    )
    is_still_open = expr("is_open AND coalesce(last_cycle >= previous_end, true)")
    updated_alerts_df = batch.previous_ends.attach(
        merged_runs_df, "left", "first_cycle"
    ).withColumn("is_open", is_still_open)
    alerts_table.merge(
        updated_alerts_df,
        batch.number,
        withdrawn=affected_alerts_df.join(merged_runs_df, ALERT_KEY, "left_anti"),
    )
