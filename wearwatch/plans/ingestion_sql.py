"""DuckDB reference queries for the ingestion jobs."""

from wearwatch.plans.common_sql import format_each, build_query

TEXT_READINGS = build_query("SELECT * EXCLUDE (line_id, file_name) FROM good_lines")

DELIVERED_READINGS = build_query("SELECT * FROM delivered")

REJECTED_LINES = build_query("""
    SELECT line_id, file_name, line_no, line_text, len(fields)::INT AS field_count, verdict AS reason
    FROM parsed_lines WHERE verdict NOT IN ('valid', 'blank')""")

MERGED_HISTORY = build_query("SELECT * FROM merged")

HISTORY_AUDIT = f"""
    SELECT unit_id, sum(copies)::BIGINT AS delivered_rows, count(*) AS readings, min(cycle) AS first_cycle,
        max(cycle) AS last_cycle, sum(gap)::BIGINT AS missing_cycles, max(gap) AS longest_gap,
        count(*) FILTER (incomplete) AS incomplete_readings,
        first_cycle = 1 AND delivered_rows = readings AND missing_cycles + incomplete_readings = 0 AS is_clean
    FROM (
        SELECT unit_id, cycle, count(*) AS copies,
            bool_or(false IN ({format_each("coalesce(isfinite({0}), false)")})) AS incomplete,
            coalesce(cycle::BIGINT - lag(cycle) OVER (PARTITION BY unit_id ORDER BY cycle) - 1, 0) AS gap
        FROM telemetry GROUP BY unit_id, cycle)
    GROUP BY unit_id"""
