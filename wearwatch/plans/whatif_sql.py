"""DuckDB SQL equivalents of the what-if jobs."""

from wearwatch.plans.common_sql import (
    RISK_BAND_EXPR,
    FEATURES,
    format_each,
    models,
    build_query,
)

SCENARIO_FEATURES = build_query("SELECT * FROM scenario_features")

WATERFALLS = build_query(
    """
    SELECT scenario_id, step, feature, phi, end_value - phi AS start_value, end_value
    FROM (
        SELECT *, (FROM baseline) + sum(phi) OVER (PARTITION BY scenario_id ORDER BY step) AS end_value FROM moves)""",
    model_rows="FROM scenario_features",
    applied=models("forest"),
    moves="""
    SELECT scenario_id, least(place, 10)::INT AS step, if(place < 10, feature, 'other') AS feature, sum(phi) AS phi
    FROM numbered JOIN attributions USING (row_no)
    GROUP BY ALL""",
)

_RISKS = f"""
    SELECT scenario_id, cycle, probability, 100 * probability AS percent, {RISK_BAND_EXPR}
    FROM numbered JOIN tree_scores USING (row_no)"""

SCENARIO_RISKS = build_query(_RISKS, model_rows="FROM scenario_features")

_SHORTLIST_CTES = {
    "adjustable": "SELECT feature FROM gains WHERE importance_rank <= 5",
    "model_rows": "FROM scenario_features",
}
_TOP_CONTRIBUTIONS = "SELECT scenario_id, top_feature, contribution, direction FROM numbered JOIN strongest USING (row_no)"

SCENARIO_DIAGNOSES = f"""
    SELECT * FROM ({build_query(_RISKS, **_SHORTLIST_CTES)})
    JOIN ({build_query(_TOP_CONTRIBUTIONS, **_SHORTLIST_CTES, applied=models("forest"))}) USING (scenario_id)"""

SENSITIVITY_RISKS = build_query(
    f"SELECT scenario_id, swept AS feature, step, amount, probability, {RISK_BAND_EXPR} FROM numbered NATURAL JOIN tree_scores",
    adjustable=_SHORTLIST_CTES["adjustable"],
    model_rows=f"""
    SELECT * REPLACE ({format_each("if(swept = '{0}', amount, {0}) AS {0}", FEATURES)})
    FROM (
        SELECT *, unnest((
            SELECT list({{swept: feature, step: step, amount: low + (high - low) * step / 4}})
            FROM (
                SELECT feature, if(feature = 'cycle', 1, min_value) AS low,
                    if(feature = 'cycle', 400, max_value) AS high, unnest([0, 1, 2, 3, 4]) AS step
                FROM adjustable LEFT JOIN fleet_ranges USING (feature))
            WHERE low IS NOT NULL), recursive := true)
        FROM scenario_features)""",
)
