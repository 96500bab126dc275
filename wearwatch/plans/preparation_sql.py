"""DuckDB reference queries for the data preparation jobs."""

from wearwatch.plans.common_sql import (
    FEATURES,
    SELECTED_MEASURES,
    ROLLING_FEATURES,
    STATUS_EXPR,
    labels_sql,
    rolling_features_sql,
    build_query,
)

CHANNEL_SCREENING = build_query("SELECT * FROM screen")

RUL_LABELS = build_query(
    f"SELECT unit_id, cycle, rul, failure, {STATUS_EXPR} FROM labelled"
)

ROLLING_STATS = build_query(
    f"SELECT unit_id, cycle, {', '.join(ROLLING_FEATURES)} FROM history_features"
)

_FEATURE_TABLE = (
    f"SELECT unit_id, cycle, rul, failure, {SELECTED_MEASURES} FROM history_features"
)

FEATURE_TABLE = build_query(_FEATURE_TABLE)

_DELIVERED = build_query(
    "SELECT * EXCLUDE (line_id, file_name, deliveries) FROM delivered"
)

FEATURE_TABLE_FROM_TEXT = build_query(_FEATURE_TABLE, readings=_DELIVERED)

REFRESHED_FEATURE_TABLE = build_query(
    f"""
    SELECT unit_id, cycle, rul, failure, {SELECTED_MEASURES}, unit_id IN (SELECT unit_id FROM delivered) AS refreshed
    FROM merged_features""",
    merged_features=rolling_features_sql(f"({labels_sql('merged')})"),
)

FEATURE_PROFILE = build_query(
    f"""
    SELECT feature, (row_number() OVER (ORDER BY list_position({list(FEATURES)}, feature)) - 1)::INT AS ordinal,
        min_value, max_value, mean_value
    FROM fleet_ranges WHERE feature = 'cycle' OR regexp_replace(feature, 'roll_(mean|std)_', '') IN (FROM kept)"""
)
