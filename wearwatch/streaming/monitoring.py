"""Streaming jobs that monitor sensor health and model metrics, and score what-if requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from wearwatch.functions.columns import risk_band, risk_percent
from wearwatch.operators.metrics import (
    IS_VALID_PREDICTION,
    MACRO_F1,
    confusion_count_columns,
    row_log_loss,
)
from wearwatch.operators.reshape import summarize
from wearwatch.operators.scenarios import scenario_features
from wearwatch.operators.scoring import score_model
from wearwatch.operators.screening import MISSING_COUNT_AGG, VARIANCE_AGG, verdict
from wearwatch.plans.whatif import get_feature_ranges
from wearwatch.schema import SENSORS
from wearwatch.sources.model_store import load_models
from wearwatch.streaming.feed import (
    StreamingTable,
    Pace,
    deduplicate_stream,
    maintain_tables,
    read_table_stream,
)


def stream_daily_sensor_health(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Compute daily sensor statistics from the deduplicated live feed to flag missing values and low variance."""
    messages_df = read_table_stream(spark, source, "live_readings", pace).filter(
        "recorded_at IS NOT NULL"
    )
    sensor_values_df = messages_df.selectExpr(
        "message_id", "date(recorded_at) AS recorded_day", *SENSORS
    )
    agg_exprs = (
        "count(*) AS messages",
        MISSING_COUNT_AGG,
        "avg(value) AS mean_value",
        VARIANCE_AGG,
    )
    daily_stats_df = summarize(
        deduplicate_stream(sensor_values_df, ["message_id"]),
        SENSORS,
        *agg_exprs,
        by=["recorded_day"]
    )
    health_df = daily_stats_df.select("*", verdict("sensor"))
    return maintain_tables(
        output,
        pace,
        StreamingTable("sensor_health", health_df, ["recorded_day", "sensor"]),
    )


def stream_model_metrics(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update each model's confusion counts, macro F1 and log loss as labelled predictions arrive."""
    predictions_df = deduplicate_stream(
        read_table_stream(spark, source, "prediction_log", pace).filter(
            IS_VALID_PREDICTION
        ),
        ["row_id", "model"],
    )
    totals_df = predictions_df.groupBy("model").agg(
        *confusion_count_columns(), avg(row_log_loss()).alias("log_loss")
    )
    metrics_df = totals_df.selectExpr("* EXCEPT (log_loss)", MACRO_F1, "log_loss")
    return maintain_tables(
        output, pace, StreamingTable("metrics", metrics_df, ["model"])
    )


def stream_scenario_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    ranges: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate what-if requests by `scenario_id` and score their risk with the boosted model."""
    model_set = load_models(spark, models or source, ["boosted"])
    feature_ranges = get_feature_ranges(spark, source, model_set, ranges)
    requests_df = deduplicate_stream(
        read_table_stream(spark, source, "scenarios", pace), ["scenario_id"]
    )
    scored_df = score_model(
        scenario_features(requests_df, feature_ranges),
        model_set,
        "boosted",
        ["scenario_id", "cycle"],
    )
    return maintain_tables(
        output,
        pace,
        StreamingTable("answers", scored_df.select("*", risk_percent(), risk_band())),
    )
