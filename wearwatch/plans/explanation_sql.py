"""DuckDB reference queries for the model explanation jobs."""

from wearwatch.plans.common_sql import FEATURES, format_each, models, build_query

GAIN_IMPORTANCE = build_query("""
    SELECT feature, splits, importance, importance_rank,
        sum(importance) OVER (ORDER BY importance_rank) AS cumulative_importance,
        importance_rank <= 8 AS in_report, importance_rank <= 5 AS is_adjustable
    FROM gains""")

_WIDE_ATTRIBUTIONS = f"""
    SELECT unit_id, cycle, (FROM baseline) AS base_value, model_output, {format_each("phis['{0}'] AS phi_{0}", FEATURES)}
    FROM numbered JOIN tree_scores USING (row_no)
    JOIN (SELECT row_no, map(list(feature), list(phi)) AS phis FROM attributions GROUP BY row_no) USING (row_no)"""

BOOSTED_ATTRIBUTIONS = build_query(_WIDE_ATTRIBUTIONS)

FOREST_ATTRIBUTIONS = build_query(
    _WIDE_ATTRIBUTIONS, model_rows="FROM live_features", applied=models("forest")
)

_RANKED_FEATURES = """
    SELECT feature, avg(abs(phi)) AS mean_size,
        least(row_number() OVER (ORDER BY round(mean_size, 9) DESC, ordinal), 10)::INT AS feature_rank,
        if(feature_rank < 10, feature, 'other') AS shown_as
    FROM model_features LEFT JOIN attributions USING (feature, ordinal)
    GROUP BY feature, ordinal"""

ATTRIBUTION_RANKING = build_query(
    """
    SELECT feature_rank, shown_as AS feature, sum(mean_size) AS mean_abs_phi, count(*)::INT AS features
    FROM leaders GROUP BY ALL""",
    leaders=_RANKED_FEATURES,
)

BEESWARM = build_query(
    """
    SELECT unit_id, cycle, feature_rank, shown_as AS feature,
        max(value) FILTER (feature_rank < 10 AND isfinite(value)) AS value, sum(phi) AS phi
    FROM numbered JOIN attributions USING (row_no) JOIN leaders USING (feature)
    GROUP BY ALL""",
    model_rows="FROM live_features",
    leaders=_RANKED_FEATURES,
)

TOP_FEATURE_COUNTS = build_query("""
    SELECT failure, top_feature AS feature, direction, count(*) AS readings, count(DISTINCT unit_id) AS units,
        avg(contribution) AS mean_phi
    FROM numbered JOIN strongest USING (row_no)
    GROUP BY ALL""")
