"""DuckDB reference queries for the evaluation jobs."""

from wearwatch.plans.common_sql import (
    RISK_BAND_EXPR,
    CONFUSION_COUNTS,
    F1_FAILURE,
    F1_HEALTHY,
    MACRO_F1,
    auc_sql,
    build_query,
)

ROW_LOG_LOSS = "-ln(least(greatest(if(failure = 1, probability, 1 - probability), 1e-7), 1 - 1e-7))"

RISK_BANDS = f"""
    SELECT row_id, model, 100 * probability AS percent, {RISK_BAND_EXPR}, (probability > 0.5)::INT AS prediction
    FROM (
        SELECT DISTINCT row_id, model, if(probability BETWEEN 0 AND 1, probability, NULL) AS probability
        FROM prediction_log)"""

CLASSIFICATION_REPORT = build_query(f"""
    SELECT model, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
        tp / nullif(tp + fn, 0) AS recall, {F1_FAILURE} AS f1_failure, {F1_HEALTHY} AS f1_healthy, {MACRO_F1}
    FROM usable GROUP BY model""")

CROSS_ENTROPY = build_query(f"""
    SELECT model, count(*) AS scored, avg(loss) AS log_loss,
        if(count(DISTINCT failure) = 2, sum(weight * loss) / sum(weight), NULL) AS weighted_log_loss
    FROM (
        SELECT *, {ROW_LOG_LOSS} AS loss, if(failure = 0, 1, sum(1 - failure) OVER own / sum(failure) OVER own) AS weight
        FROM usable WINDOW own AS (PARTITION BY model))
    GROUP BY model""")

_ROC_POINTS_CTE = """
    SELECT model, row_number() OVER downwards - 1 AS point, threshold,
        sum(negatives) OVER downwards AS alarms, sum(negatives) OVER (PARTITION BY model) AS healthy,
        alarms / nullif(healthy, 0) AS fpr,
        sum(positives) OVER downwards / nullif(sum(positives) OVER (PARTITION BY model), 0) AS tpr
    FROM (
        SELECT model, probability AS threshold, sum(failure) AS positives, sum(1 - failure) AS negatives
        FROM usable GROUP BY ALL
        UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM usable)
    WINDOW downwards AS (PARTITION BY model ORDER BY threshold DESC NULLS FIRST)"""

ROC_POINTS = build_query(
    "SELECT model, point, threshold, fpr, tpr FROM points", points=_ROC_POINTS_CTE
)

OPERATING_POINTS = build_query(
    """
    SELECT model, threshold, fpr, tpr FROM points WHERE fpr + tpr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY abs(5 * alarms - healthy), fpr, tpr DESC) = 1""",
    points=_ROC_POINTS_CTE,
)

EXACT_AUC = build_query(auc_sql("usable", "model"))

BINNED_AUC = build_query(
    f"""
    SELECT model, positives + negatives AS scored, auc AS auc_estimate,
        tied / 2 / nullif(positives * negatives, 0) AS error_bound
    FROM ({auc_sql("binned", "model", "bin")}) JOIN unseparated USING (model)""",
    binned="SELECT *, len([k FOR k IN range(1, 199) IF probability > k / 199]) AS bin FROM usable",
    unseparated="""
    SELECT model, sum(pairs) AS tied
    FROM (SELECT model, sum(failure) * sum(1 - failure) AS pairs FROM binned GROUP BY model, bin)
    GROUP BY model""",
)

MODEL_RANKING = build_query(
    f"""
    SELECT model, scored, macro_f1, auc, row_number() OVER (ORDER BY round(macro_f1, 9) DESC, model)::INT AS model_rank
    FROM (SELECT model, count(*) AS scored, {CONFUSION_COUNTS}, {MACRO_F1} FROM shared GROUP BY model)
    JOIN ({auc_sql("shared", "model")}) USING (model)""",
    shared="""
    FROM usable WHERE model IN ('logistic', 'tree', 'forest', 'boosted')
    QUALIFY count(*) OVER (PARTITION BY row_id) = 4""",
)
