"""Shared DuckDB CTEs used to build the reference queries that give each job's expected results.

They implement the definitions directly, with windows over entire units and sums over feature subsets, and share no code
with the Spark operators. That makes them an independent check, but suitable for small datasets only.
"""

import re

from wearwatch.schema import CHANNELS, SENSORS, SETTINGS

ROLLING_FEATURES = (
    *(f"roll_mean_{sensor}" for sensor in SENSORS),
    *(f"roll_std_{sensor}" for sensor in SENSORS),
)
MEASURES = (*SETTINGS, *ROLLING_FEATURES)
FEATURES = ("cycle", *MEASURES)

STATUS_EXPR = (
    "if(failure = 1, 'Imminent Failure (RUL <= 30)', 'Healthy (RUL > 30)') AS status"
)
RISK_BAND_EXPR = """CASE WHEN probability < 0.3::DOUBLE THEN 'nominal' WHEN probability < 0.7::DOUBLE THEN 'caution'
    WHEN probability IS NOT NULL THEN 'critical' END AS band"""
CONDITION_EXPRS = """
    floor(op_setting_1 + 0.5)::BIGINT AS setting_1, floor(10 * op_setting_2 + 0.5)::BIGINT AS setting_2_tenths,
    floor(op_setting_3 + 0.5)::BIGINT AS setting_3"""
CONFUSION_COUNTS = """
    count(*) FILTER (failure = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (failure = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (failure = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER (failure = 0 AND probability <= 0.5) AS tn"""
F1_FAILURE = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
F1_HEALTHY = "coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)"
MACRO_F1 = f"({F1_FAILURE} + {F1_HEALTHY}) / 2 AS macro_f1"


def format_each(template: str, names=CHANNELS) -> str:
    """Format the template with each name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


FINITE_CHANNELS = format_each("if(isfinite({0}), {0}, NULL) AS {0}")


def unpivot_sql(table: str, columns, name_col: str) -> str:
    """Return SQL that unpivots `columns` into `name_col` and `value`, keeping nulls."""
    return f"FROM {table} UNPIVOT INCLUDE NULLS (value FOR {name_col} IN ({', '.join(columns)}))"


def labels_sql(table: str) -> str:
    """Return SQL that adds the unit's last cycle, remaining useful life (RUL) and failure label to each reading."""
    return f"""
        SELECT *, max(cycle) OVER (PARTITION BY unit_id) AS last_cycle, last_cycle - cycle AS rul,
            (rul <= 30)::INT AS failure
        FROM {table}"""


def rolling_features_sql(table: str) -> str:
    """Return SQL that adds every sensor's rolling mean and standard deviation to each reading."""
    return f"""
        SELECT *, {format_each("avg({0}) OVER recent AS roll_mean_{0}", SENSORS)},
            {format_each("coalesce(stddev_samp({0}) OVER recent, 0) AS roll_std_{0}", SENSORS)}
        FROM {table}
        WINDOW recent AS (PARTITION BY unit_id ORDER BY cycle ROWS 19 PRECEDING)"""


def auc_sql(table: str, group_by: str, score_expr: str = "probability") -> str:
    """Return SQL that computes the AUC per group using the rank-sum formula."""
    return f"""
        SELECT {group_by}, count(*) FILTER (failure = 1) AS positives, count(*) FILTER (failure = 0) AS negatives,
            (sum(mid_rank) FILTER (failure = 1) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_expr})
                + (count(*) OVER (PARTITION BY {group_by}, {score_expr}) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {group_by}"""


SELECTED_MEASURES = ", ".join(
    f"if('{channel}' IN (FROM kept), {measure}, NULL) AS {measure}"
    for channel, measure in zip(CHANNELS + SENSORS, MEASURES)
)

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LINE_VALUES = ", ".join(
    f"nullif(try_cast(fields[{position}] AS DOUBLE), 'nan'::DOUBLE) AS {channel}"
    for position, channel in enumerate(CHANNELS, start=3)
)

# Listed in dependency order: no CTE references a later one. A query may add or override CTEs.
SHARED_CTES = {
    "readings": f"SELECT DISTINCT unit_id, cycle, {FINITE_CHANNELS} FROM telemetry",
    "labelled": labels_sql("readings"),
    "screen": f"""
        SELECT channel, count(unit_id) - count(value) AS missing, var_samp(value) AS variance,
            CASE WHEN missing > 0 THEN 'has_missing'
                WHEN channel LIKE 's%' AND variance < 1e-5 THEN 'low_variance' ELSE 'kept' END AS verdict
        FROM (SELECT unnest({list(CHANNELS)}) AS channel)
        LEFT JOIN ({unpivot_sql("readings", CHANNELS, "channel")}) USING (channel)
        GROUP BY channel""",
    "kept": "SELECT channel FROM screen WHERE verdict = 'kept'",
    "sensor_values": f"{unpivot_sql('labelled', SENSORS, 'sensor')} WHERE sensor IN (FROM kept)",
    "history_features": rolling_features_sql("labelled"),
    "parsed_lines": rf"""
        SELECT *, CASE
            WHEN len(fields) = 0 THEN 'blank'
            WHEN len(fields) NOT BETWEEN 2 AND 26 THEN 'field_count'
            WHEN NOT (regexp_full_match(fields[1], '[0-9]{{1,18}}') AND regexp_full_match(fields[2], '[0-9]{{1,9}}'))
                THEN 'bad_key'
            WHEN list_contains([
                lower(field) = 'nan' OR regexp_full_match(field, '{_NUMBER}')
                    AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
                FOR field IN fields[3:]], false) THEN 'bad_number'
            ELSE 'valid' END AS verdict
        FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\r]+') AS fields FROM telemetry_lines)""",
    "good_lines": f"""
        SELECT try_cast(fields[1] AS BIGINT) AS unit_id, try_cast(fields[2] AS INT) AS cycle, {_LINE_VALUES},
            line_id, file_name
        FROM parsed_lines WHERE verdict = 'valid'""",
    "delivered": """
        SELECT *, count(*) OVER reading AS deliveries FROM good_lines
        WINDOW reading AS (PARTITION BY unit_id, cycle) QUALIFY line_id = max(line_id) OVER reading""",
    "merged": """
        SELECT d.* EXCLUDE (line_id, file_name, deliveries), if(r.cycle IS NULL, 'inserted', 'replaced') AS origin
        FROM delivered d LEFT JOIN readings r ON d.unit_id = r.unit_id AND d.cycle = r.cycle
        UNION ALL SELECT *, 'kept' FROM readings ANTI JOIN delivered USING (unit_id, cycle)""",
    "current_readings": f"""
        SELECT unit_id, cycle, message_id, count(*) OVER (PARTITION BY unit_id, cycle) AS versions, {FINITE_CHANNELS}
        FROM (SELECT DISTINCT * FROM live_readings WHERE unit_id IS NOT NULL AND cycle IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY received_at DESC, message_id DESC) = 1""",
    "live_features": rolling_features_sql(f"({labels_sql('current_readings')})"),
    "usable": "SELECT DISTINCT * FROM prediction_log WHERE failure IN (0, 1) AND probability BETWEEN 0 AND 1",
    "gains": """
        SELECT *, row_number() OVER (ORDER BY round(importance, 9) DESC, ordinal)::INT AS importance_rank
        FROM (
            SELECT feature, ordinal, count(gain) AS splits,
                coalesce(avg(gain) / sum(avg(gain)) OVER (), 0) AS importance
            FROM model_features LEFT JOIN (FROM tree_nodes WHERE model = 'boosted' AND NOT is_leaf) USING (ordinal)
            GROUP BY feature, ordinal)""",
    "adjustable": f"SELECT unnest({list(FEATURES)}) AS feature",
    "fleet_ranges": f"""
        SELECT feature, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
        FROM (SELECT unnest({list(FEATURES)}) AS feature)
        LEFT JOIN ({unpivot_sql("history_features", FEATURES, "feature")} WHERE isfinite(value)) USING (feature)
        GROUP BY feature""",
    "requests": "SELECT DISTINCT ON (scenario_id) * FROM scenarios",
    "amounts": """
        SELECT scenario_id, entry.feature, arg_max(entry.amount, place) AS amount
        FROM (SELECT scenario_id, unnest(overrides) AS entry, generate_subscripts(overrides, 1) AS place FROM requests)
        WHERE isfinite(entry.amount) AND entry.feature IN (FROM adjustable)
        GROUP BY ALL""",
    "scenario_features": f"""
        SELECT scenario_id, least(greatest(coalesce(any_value(cycle), 150), 1), 400) AS cycle,
            {format_each("max(value) FILTER (feature = '{0}') AS {0}", MEASURES)}
        FROM (
            SELECT *, if(amount IS NULL OR mean_value IS NULL, mean_value,
                least(greatest(amount, min_value), max_value)) AS value
            FROM (SELECT scenario_id, cycle, unnest({list(MEASURES)}) AS feature FROM requests)
            JOIN fleet_ranges USING (feature) LEFT JOIN amounts USING (scenario_id, feature))
        GROUP BY scenario_id""",
    "model_rows": "FROM history_features",
    "applied": "SELECT 'boosted' AS model",
    "numbered": "SELECT row_number() OVER () AS row_no, * FROM model_rows",
    "scaled": f"""
        SELECT row_no, feature, ordinal, value, if(isfinite(value), (value - center) / spread, 0) AS x
        FROM ({unpivot_sql("numbered", FEATURES, "feature")}) JOIN model_features USING (feature)""",
    "vectors": "SELECT row_no, list(x ORDER BY ordinal) AS xs FROM scaled GROUP BY row_no",
    "inputs": "SELECT row_no, xs, unnest((SELECT list(model) FROM applied)) AS model FROM vectors",
    "paths": """
        SELECT node_id, []::STRUCT(ordinal INT, threshold DOUBLE, is_left BOOLEAN, share DOUBLE)[] AS turns
        FROM tree_nodes WHERE node_depth = 0 AND model IN (FROM applied)
        UNION ALL
        SELECT child.node_id, list_append(turns, {
            ordinal: parent.ordinal, threshold: parent.threshold,
            is_left: child.node_id = parent.left_id, share: child.cover / parent.cover})
        FROM paths
        JOIN (SELECT *, unnest([left_id, right_id]) AS child_id FROM tree_nodes WHERE NOT is_leaf) parent
            USING (node_id)
        JOIN tree_nodes child ON child.node_id = child_id""",
    "conditions": """
        SELECT node_id, ordinal, product(share) AS share,
            coalesce(max(threshold) FILTER (NOT is_left), '-inf') AS above,
            coalesce(min(threshold) FILTER (is_left), 'inf') AS up_to,
            1 << (row_number() OVER (PARTITION BY node_id ORDER BY ordinal) - 1) AS flag
        FROM (SELECT node_id, unnest(turns, recursive := true) FROM paths JOIN tree_nodes USING (node_id) WHERE is_leaf)
        GROUP BY node_id, ordinal""",
    "leaves": """
        SELECT node_id, model, leaf_value / if(model = 'boosted', 1, trees) AS worth, count(*)::INT AS width
        FROM (SELECT *, count(DISTINCT tree_id) OVER (PARTITION BY model) AS trees FROM tree_nodes)
        JOIN conditions USING (node_id)
        GROUP BY ALL""",
    "meetings": """
        SELECT row_no, node_id, sum(if(x > above AND x <= up_to, flag, 0))::BIGINT AS met
        FROM scaled JOIN conditions USING (ordinal)
        GROUP BY ALL""",
    "descent": """
        SELECT row_no, node_id FROM inputs JOIN tree_nodes USING (model) WHERE node_depth = 0
        UNION ALL
        SELECT row_no, if(x <= threshold, left_id, right_id)
        FROM descent JOIN tree_nodes USING (node_id) JOIN scaled USING (row_no, ordinal)""",
    "tree_scores": """
        SELECT row_no, model, if(model = 'boosted', sum(leaf_value), avg(leaf_value)) AS model_output,
            if(model = 'boosted', 1 / (1 + exp(-model_output)), model_output) AS probability
        FROM descent JOIN tree_nodes USING (node_id) WHERE is_leaf
        GROUP BY row_no, model""",
    "layers": """
        SELECT model, layer_no, list({bias: bias, weights: weights} ORDER BY neuron_no) AS neurons,
            layer_no = max(layer_no) OVER (PARTITION BY model) AS is_last
        FROM network_weights GROUP BY model, layer_no""",
    "activations": """
        SELECT row_no, model, 0 AS layer_no, xs, false AS is_output FROM inputs
        UNION ALL
        SELECT row_no, model, layer_no + 1, [
            greatest(neuron.bias + list_dot_product(neuron.weights, xs), if(is_last, -700, 0)) FOR neuron IN neurons
        ], is_last
        FROM activations JOIN layers USING (model, layer_no)""",
    "network_scores": "SELECT row_no, model, 1 / (1 + exp(-xs[1])) AS probability FROM activations WHERE is_output",
    "all_scores": "SELECT row_no, model, probability FROM tree_scores UNION ALL FROM network_scores",
    "baseline": """
        SELECT sum(leaf_value * cover / root_cover) / if(model = 'boosted', 1, count(DISTINCT tree_id)) AS base_value
        FROM (SELECT *, max(cover) OVER (PARTITION BY tree_id) AS root_cover FROM tree_nodes)
        WHERE is_leaf AND model IN (FROM applied) GROUP BY model""",
    "coalitions": """
        SELECT node_id, met, known, width,
            worth * product(if(known & flag = 0, share, (met & flag != 0)::DOUBLE)) AS payoff
        FROM (
            SELECT *, unnest(range(1 << width)) AS known FROM (SELECT *, unnest(range(1 << width)) AS met FROM leaves))
        JOIN conditions USING (node_id)
        GROUP BY node_id, met, known, width, worth""",
    "credits": """
        SELECT node_id, met, ordinal, sum(
            if(known & flag = 0, -payoff, payoff) * factorial(bit_count(known & ~flag)::INT)
                * factorial(width - 1 - bit_count(known & ~flag)::INT) / factorial(width)) AS credit
        FROM coalitions JOIN conditions USING (node_id)
        GROUP BY ALL""",
    "attributions": """
        SELECT row_no, feature, ordinal, value, coalesce(total, 0) AS phi,
            row_number() OVER (PARTITION BY row_no ORDER BY round(abs(phi), 9) DESC, ordinal) AS place
        FROM scaled LEFT JOIN (
            SELECT row_no, ordinal, sum(credit) AS total FROM meetings JOIN credits USING (node_id, met) GROUP BY ALL
        ) USING (row_no, ordinal)""",
    "strongest": """
        SELECT row_no, feature AS top_feature, phi AS contribution, if(phi > 0, 'higher', 'lower') AS direction
        FROM attributions WHERE place = 1""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Build a complete query by prefixing the final SELECT with the CTEs it references, directly or transitively."""
    ctes = {**SHARED_CTES, **extra_ctes}
    required_ctes = []
    search_text = select
    for name in reversed(ctes):
        if re.search(rf"(FROM|JOIN)\s+{name}\b", search_text):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({ctes[name]})")
            search_text += f"\n{ctes[name]}"
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + f"\n{select}"
        if required_ctes
        else select
    )


def models(*names: str) -> str:
    """Return the body of the `applied` CTE, which lists the models to apply."""
    return f"SELECT unnest({list(names)}) AS model"
