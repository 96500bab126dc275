"""DuckDB SQL equivalents of the hyperparameter search reports."""

from wearwatch.plans.common_sql import format_each, build_query

DISTINCT_TRIALS = "SELECT DISTINCT * FROM tuning_trials"

_RANGE_COLUMNS = ("learning_rate", "dropout_rate", "val_auc")
_TRIALS = f"""
    SELECT DISTINCT trial_id, search_id, hidden_layers,
        {format_each("if(isfinite({0}), {0}, NULL) AS {0}", (*_RANGE_COLUMNS, "mean_test_score"))}
    FROM tuning_trials"""

SEARCH_SUMMARIES = build_query(
    "SELECT * FROM ranges LEFT JOIN winners USING (search_id)",
    trials=_TRIALS,
    ranges=f"""
    SELECT search_id, count(*) AS trials, count(DISTINCT hidden_layers) AS architectures,
        {format_each("min({0}) AS min_{0}, max({0}) AS max_{0}", _RANGE_COLUMNS)}
    FROM trials GROUP BY search_id""",
    winners=f"""
    SELECT search_id, {format_each("{0} AS best_{0}", ("trial_id", "hidden_layers", "learning_rate", "dropout_rate"))}
    FROM trials WHERE val_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY val_auc DESC, trial_id) = 1""",
)

SCORE_HEATMAP = build_query(
    """
    SELECT search_id, hidden_layers, learning_rate, dropout_rate, count(*) AS trials,
        avg(mean_test_score) AS mean_score
    FROM (
        FROM trials WHERE hidden_layers IS NOT NULL AND learning_rate + dropout_rate + mean_test_score IS NOT NULL
        QUALIFY dropout_rate =
            first(dropout_rate) OVER (PARTITION BY search_id ORDER BY mean_test_score DESC, trial_id))
    GROUP BY ALL""",
    trials=_TRIALS,
)

LAYER_CODES = build_query(
    """
    SELECT trial_id, search_id, hidden_layers,
        if(first_use IS NULL, NULL, dense_rank() OVER (PARTITION BY search_id ORDER BY first_use) - 1)::INT
            AS layer_code
    FROM (
        SELECT *, min(trial_id) FILTER (hidden_layers IS NOT NULL) OVER same_layers AS first_use
        FROM trials WINDOW same_layers AS (PARTITION BY search_id, hidden_layers))""",
    trials=_TRIALS,
)
