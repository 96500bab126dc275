"""DuckDB reference queries for the exploration jobs and the fleet overview."""

from wearwatch.plans.common_sql import (
    CONDITION_EXPRS,
    STATUS_EXPR,
    auc_sql,
    format_each,
    build_query,
    unpivot_sql,
)
from wearwatch.schema import SENSORS

CLASS_SHARES = build_query("""
    SELECT failure, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share,
        row_number() OVER (ORDER BY count(*) DESC, failure)::INT AS size_rank
    FROM labelled GROUP BY failure""")

REMAINING_LIFE_HISTOGRAM = build_query(
    """
    SELECT bin::INT AS bin, bin * longest / 50 AS lower_edge, (bin + 1) * longest / 50 AS upper_edge,
        count(rul) AS readings
    FROM (SELECT unnest(range(50)) AS bin, max(rul) AS longest FROM labelled HAVING count(*) > 0)
    LEFT JOIN binned USING (bin)
    GROUP BY ALL""",
    binned="SELECT rul, least(50 * rul::BIGINT // greatest(max(rul) OVER (), 1), 49) AS bin FROM labelled",
)

LONG_READINGS = build_query(
    f"SELECT unit_id, cycle, sensor, value, failure, {STATUS_EXPR} FROM sensor_values"
)

BOX_STATISTICS = build_query(
    """
    SELECT sensor, failure, count(*) AS readings, q1, median, q3,
        min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
        max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
        count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
    FROM sensor_values JOIN fences USING (sensor, failure)
    GROUP BY ALL""",
    fences="""
    SELECT sensor, failure, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM sensor_values GROUP BY sensor, failure""",
)

_RANKED_MEDIAN_SHIFTS = """
    SELECT *, row_number() OVER (ORDER BY round(median_shift, 9) DESC, sensor[2:]::INT)::INT AS shift_rank
    FROM (
        SELECT sensor, median(value) FILTER (failure = 0) AS healthy_median,
            median(value) FILTER (failure = 1) AS failing_median, abs(failing_median - healthy_median) AS median_shift
        FROM sensor_values GROUP BY sensor HAVING median_shift IS NOT NULL)"""

MEDIAN_SHIFTS = build_query(_RANKED_MEDIAN_SHIFTS)

CORRELATIONS = build_query(
    """
    SELECT a.name AS var_a, b.name AS var_b, nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM variables a JOIN variables b USING (unit_id, cycle)
    GROUP BY ALL""",
    variables="""
    SELECT unit_id, cycle, sensor AS name, value FROM sensor_values
    UNION ALL SELECT unit_id, cycle, 'failure', failure FROM labelled""",
)

_RANKED_CORRELATIONS = """
    SELECT sensor, corr(value, failure) AS correlation,
        row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, sensor[2:]::INT)::INT AS strength_rank
    FROM sensor_values GROUP BY sensor HAVING count(DISTINCT failure) = 2"""

FAILURE_CORRELATIONS = build_query(_RANKED_CORRELATIONS)

FLEET_OVERVIEW = build_query(
    """
    SELECT count(DISTINCT unit_id) AS units, count(*) AS readings, count(*) FILTER (failure = 1) AS positive_rows,
        count(*) FILTER (failure = 0) / nullif(positive_rows, 0) AS imbalance_ratio,
        (SELECT count(*)::INT FROM kept WHERE channel LIKE 's%') AS kept_sensors,
        (SELECT sensor FROM largest_shift) AS shift_sensor, (SELECT median_shift FROM largest_shift) AS median_shift,
        (SELECT sensor FROM closest_link) AS correlated_sensor, (SELECT correlation FROM closest_link) AS correlation
    FROM labelled""",
    largest_shift=f"FROM (FROM ({_RANKED_MEDIAN_SHIFTS}) ORDER BY sensor[2:]::INT LIMIT 5) ORDER BY shift_rank LIMIT 1",
    closest_link=f"FROM ({_RANKED_CORRELATIONS}) WHERE strength_rank = 1",
)

CONDITION_EFFECTS = build_query(f"""
    SELECT {CONDITION_EXPRS}, sensor,
        count(*) FILTER (failure = 0) AS healthy_readings, count(*) FILTER (failure = 1) AS failing_readings,
        avg(value) FILTER (failure = 0) AS healthy_mean, avg(value) FILTER (failure = 1) AS failing_mean,
        stddev_samp(value) FILTER (failure = 0) AS healthy_deviation
    FROM sensor_values WHERE op_setting_1 + op_setting_2 + op_setting_3 IS NOT NULL
    GROUP BY ALL""")

FIRST_UNIT_TRAJECTORIES = build_query(
    """
    SELECT unit_id, cycle, s11, s4, s14 FROM readings QUALIFY dense_rank() OVER (ORDER BY unit_id) <= 10"""
)

LIFE_FRACTIONS = build_query(
    "SELECT unit_id, cycle, cycle / nullif(last_cycle, 0) AS life_fraction, s11 FROM labelled"
)

LIFE_TRENDS = build_query(f"""
    SELECT unit_id, sensor, arg_min(value, cycle) AS start_value, arg_max(value, cycle) AS end_value,
        abs(end_value - start_value) AS abs_change, if(end_value >= start_value, 'increased', 'decreased') AS direction,
        last_cycle, printf('%s %s by %.2f', upper(sensor), direction, abs_change) AS summary
    FROM ({unpivot_sql("labelled", ["s11", "s4", "s14"], "sensor")}) WHERE value IS NOT NULL
    GROUP BY unit_id, sensor, last_cycle""")

DEGRADATION_CURVES = build_query("""
    SELECT sensor, ((20 * cycle::BIGINT + last_cycle - 1) // last_cycle)::INT AS stage, count(*) AS readings,
        count(DISTINCT unit_id) AS units, avg(value) AS mean_value, stddev_samp(value) AS deviation
    FROM sensor_values WHERE cycle >= 1
    GROUP BY ALL""")

_SIGNALS = f"""
    FROM (
        SELECT unit_id, cycle, failure, unnest({list(SENSORS)}) AS sensor, unnest([{format_each("{0}", SENSORS)}]) AS raw,
            unnest([{format_each("roll_mean_{0}", SENSORS)}]) AS roll_mean,
            unnest([{format_each("roll_std_{0}", SENSORS)}]) AS roll_std
        FROM history_features)
    WHERE sensor IN (FROM kept)"""

WINDOW_CONTRAST = build_query(
    """
    SELECT unit_id, failure, sensor, count(*) AS readings, avg(roll_mean) AS avg_roll_mean,
        avg(roll_std) AS avg_roll_std
    FROM signals GROUP BY ALL""",
    signals=_SIGNALS,
)

# Cast to DECIMAL first so that floating-point error cannot change how a mean that lies exactly halfway is rounded.
SIGNAL_SEPARATION = build_query(
    f"""
    SELECT sensor, signal, auc, greatest(auc, 1 - auc) AS separation
    FROM ({auc_sql("scores", "sensor, signal", "round(value::DECIMAL(38, 12), 6)")})""",
    signals=_SIGNALS,
    scores=unpivot_sql("signals", ["raw", "roll_mean", "roll_std"], "signal"),
)

VOLATILITY_ONLY_UNITS = build_query(
    """
    SELECT unit_id, count(DISTINCT cycle) AS window_readings,
        count(DISTINCT cycle) FILTER (abs(roll_mean - level) > 3 * level_spread) AS off_level_readings,
        count(DISTINCT cycle) FILTER (roll_std - noise > 3 * noise_spread) AS volatile_readings,
        volatile_readings > 0 AND off_level_readings = 0 AS is_stealth
    FROM (SELECT unit_id, cycle FROM labelled WHERE failure = 1)
    LEFT JOIN signals USING (unit_id, cycle) LEFT JOIN healthy USING (sensor)
    GROUP BY unit_id""",
    signals=_SIGNALS,
    healthy="""
    SELECT sensor, avg(roll_mean) AS level, nullif(stddev_samp(roll_mean), 0) AS level_spread,
        avg(roll_std) AS noise, nullif(stddev_samp(roll_std), 0) AS noise_spread
    FROM signals WHERE failure = 0 GROUP BY sensor""",
)
