"""DuckDB SQL equivalents of condition normalization and degradation onset detection."""

from wearwatch.plans.common_sql import (
    CONDITION_EXPRS,
    format_each,
    build_query,
    unpivot_sql,
)
from wearwatch.schema import SENSORS

_HEALTHY_WINDOW_TEMPLATE = (
    "(if(failure = 0 AND setting_1 IS NOT NULL, {0}, NULL)) OVER alike"
)
_Z_SCORE_TEMPLATE = f"({{0}} - favg{_HEALTHY_WINDOW_TEMPLATE}) / if(max{_HEALTHY_WINDOW_TEMPLATE} > min{_HEALTHY_WINDOW_TEMPLATE}, stddev_pop{_HEALTHY_WINDOW_TEMPLATE}, 1) AS z_{{0}}"

CONDITION_NORMALIZED_SIGNALS = build_query(
    f"""
    SELECT unit_id, cycle, failure, setting_1, setting_2_tenths, setting_3, {format_each(_Z_SCORE_TEMPLATE, SENSORS)}
    FROM labelled LEFT JOIN known_conditions USING (unit_id, cycle)
    WINDOW alike AS (PARTITION BY setting_1, setting_2_tenths, setting_3)""",
    known_conditions=f"""
    SELECT unit_id, cycle, {CONDITION_EXPRS} FROM labelled WHERE op_setting_1 + op_setting_2 + op_setting_3 IS NOT NULL""",
)

DRIFT_ONSETS = build_query(
    """
    SELECT unit_id, sensor, readings, onset_cycle, last_cycle - onset_cycle AS lead_cycles, level, slope, explained
    FROM (SELECT unit_id, sensor, last_cycle, count(*) AS readings FROM watched GROUP BY ALL)
    LEFT JOIN hinge_fits USING (unit_id, sensor)
    QUALIFY row_number() OVER (PARTITION BY unit_id, sensor ORDER BY round(explained, 9) DESC, onset_cycle) = 1""",
    watched=f"{unpivot_sql('labelled', ('s11', 's4', 's14'), 'sensor')} WHERE value IS NOT NULL",
    hinge_fits="""
    SELECT unit_id, sensor, onset_cycle, regr_intercept(value, hinge) AS level, regr_slope(value, hinge) AS slope,
        regr_r2(value, hinge) AS explained
    FROM (
        SELECT unit_id, sensor, onset.cycle AS onset_cycle, point.value, greatest(0, point.cycle - onset.cycle) AS hinge
        FROM watched AS onset JOIN watched AS point USING (unit_id, sensor))
    GROUP BY ALL
    HAVING count(*) >= 3 AND max(hinge) > 0 AND max(value) > min(value)""",
)
