"""DuckDB SQL for the expected contents of the streaming jobs' tables once all input has been processed."""

from wearwatch.plans.common_sql import (
    RISK_BAND_EXPR,
    CONFUSION_COUNTS,
    FINITE_CHANNELS,
    MACRO_F1,
    ROLLING_FEATURES,
    build_query,
    unpivot_sql,
)
from wearwatch.plans.evaluation_sql import ROW_LOG_LOSS
from wearwatch.schema import SENSORS

LINE_COUNTS = build_query("""
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
        count(*) FILTER (verdict = 'valid') AS valid_lines, total_lines - blank_lines - valid_lines AS rejected_lines
    FROM parsed_lines GROUP BY file_name""")

CURRENT_READINGS = build_query("SELECT * FROM current_readings")

LIVE_ROLLING_STATS = build_query(
    f"SELECT unit_id, cycle, {', '.join(ROLLING_FEATURES)} FROM live_features"
)

UNIT_STATUS = build_query(
    f"""
    SELECT unit_id, readings, cycle, probability, 100 * probability AS percent, {RISK_BAND_EXPR}
    FROM numbered JOIN tree_scores USING (row_no)""",
    model_rows="""
    SELECT *, count(*) OVER (PARTITION BY unit_id) AS readings FROM live_features QUALIFY cycle = last_cycle""",
)

CRITICAL_RUNS = build_query(
    """
    SELECT unit_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS readings,
        max(probability) AS peak_probability, bool_or(rul = 0) AS is_open
    FROM (
        SELECT unit_id, cycle, rul, probability, row_number() OVER (PARTITION BY unit_id ORDER BY cycle)
            - row_number() OVER (PARTITION BY unit_id, probability >= 0.7 ORDER BY cycle) AS run
        FROM numbered JOIN tree_scores USING (row_no))
    WHERE probability >= 0.7
    GROUP BY unit_id, run""",
    model_rows="FROM live_features",
)

DAILY_SENSOR_HEALTH = build_query(
    f"""
    SELECT recorded_day, sensor, count(*) AS messages, count(*) - count(value) AS missing, avg(value) AS mean_value,
        var_samp(value) AS variance,
        CASE WHEN missing > 0 THEN 'has_missing' WHEN variance < 1e-5 THEN 'low_variance' ELSE 'kept' END AS verdict
    FROM ({unpivot_sql("dated", SENSORS, "sensor")})
    GROUP BY recorded_day, sensor""",
    dated=f"""
    SELECT DISTINCT message_id, recorded_at::DATE AS recorded_day, {FINITE_CHANNELS}
    FROM live_readings WHERE recorded_at IS NOT NULL""",
)

MODEL_METRICS = build_query(
    f"""
    SELECT model, {CONFUSION_COUNTS}, {MACRO_F1}, avg({ROW_LOG_LOSS}) AS log_loss FROM usable GROUP BY model"""
)
