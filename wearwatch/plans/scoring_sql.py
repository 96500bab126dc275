"""DuckDB SQL equivalents of the scoring jobs."""

from wearwatch.plans.common_sql import (
    RISK_BAND_EXPR,
    CONDITION_EXPRS,
    CONFUSION_COUNTS,
    MACRO_F1,
    auc_sql,
    models,
    build_query,
)

_ALL_MODELS = models("logistic", "tree", "forest", "boosted", "mlp")
_PREDICTION_COLUMNS = "probability, (probability > 0.5)::INT AS prediction"

TREE_SCORES = build_query(
    f"SELECT unit_id, cycle, model, {_PREDICTION_COLUMNS} FROM numbered JOIN tree_scores USING (row_no)",
    applied=models("tree", "forest", "boosted"),
)

NETWORK_SCORES = build_query(
    f"SELECT unit_id, cycle, model, {_PREDICTION_COLUMNS} FROM numbered JOIN network_scores USING (row_no)",
    applied=models("logistic", "mlp"),
)

SCORECARDS = build_query(
    f"""
    SELECT * EXCLUDE (positives, negatives)
    FROM (SELECT model, count(*) AS readings, {CONFUSION_COUNTS}, {MACRO_F1} FROM judged GROUP BY model)
    JOIN ({auc_sql("judged", "model")}) USING (model)""",
    applied=_ALL_MODELS,
    judged="SELECT model, failure, round(probability, 9) AS probability FROM numbered JOIN all_scores USING (row_no)",
)

_CONDITION_COLUMNS = "setting_1, setting_2_tenths, setting_3"

CONDITION_SCORECARDS = build_query(
    f"""
    SELECT * EXCLUDE (positives, negatives)
    FROM (SELECT {_CONDITION_COLUMNS}, count(*) AS readings, {CONFUSION_COUNTS}, {MACRO_F1} FROM judged GROUP BY {_CONDITION_COLUMNS})
    JOIN ({auc_sql("judged", _CONDITION_COLUMNS)}) USING ({_CONDITION_COLUMNS})""",
    judged=f"""
    SELECT {CONDITION_EXPRS}, failure, round(probability, 9) AS probability FROM numbered JOIN tree_scores USING (row_no)""",
)

RISK_PROFILE = build_query(f"""
    SELECT least(rul, 100) AS cycles_left, count(*) AS readings, avg(probability) AS mean_probability,
        count(*) FILTER (band = 'nominal') AS nominal, count(*) FILTER (band = 'caution') AS caution,
        count(*) FILTER (band = 'critical') AS critical
    FROM (SELECT rul, probability, {RISK_BAND_EXPR} FROM numbered JOIN tree_scores USING (row_no))
    GROUP BY ALL""")

FIRST_WARNINGS = build_query("""
    SELECT unit_id, last_cycle, min(cycle) FILTER (probability >= 0.7) AS first_alert_cycle,
        last_cycle - first_alert_cycle AS lead_cycles,
        count(*) FILTER (probability >= 0.7 AND rul <= 30) AS timely_alerts,
        count(*) FILTER (probability >= 0.7 AND rul > 30) AS early_alerts,
        CASE WHEN lead_cycles IS NULL THEN 'missed' WHEN lead_cycles <= 30 THEN 'timely' ELSE 'early' END AS outcome
    FROM numbered JOIN tree_scores USING (row_no)
    GROUP BY unit_id, last_cycle""")

LATEST_PREDICTIONS = build_query(
    f"SELECT unit_id, model, cycle, {_PREDICTION_COLUMNS} FROM numbered JOIN all_scores USING (row_no)",
    model_rows="FROM live_features WHERE cycle = last_cycle",
    applied=_ALL_MODELS,
)

LIVE_DIAGNOSES = build_query(
    f"""
    SELECT unit_id, cycle, probability, {RISK_BAND_EXPR}, top_feature, contribution, direction, cycle = last_cycle AS is_latest
    FROM numbered JOIN tree_scores USING (row_no) JOIN strongest USING (row_no)""",
    model_rows="FROM live_features",
)
