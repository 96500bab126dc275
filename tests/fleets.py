"""Builders for small test tables. All units, readings and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import count, cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wearwatch.schema import CHANNELS, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
MODEL_TABLES = ("model_features", "tree_nodes", "network_weights")


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def make_reading(unit: int, cycle_num: int, **overrides) -> dict:
    """Build a complete reading with seeded random channel values, then apply `overrides`."""
    rng = random.Random(f"{unit} {cycle_num}")
    return {
        "unit_id": unit,
        "cycle": cycle_num,
        **{name: round(rng.uniform(1, 9), 2) for name in CHANNELS},
        **overrides,
    }


def make_empty_tables(source_dir: str) -> dict[str, list[dict]]:
    return {
        table_name: (
            read_rows(source_dir, table_name) if table_name in MODEL_TABLES else []
        )
        for table_name in TABLE_SCHEMAS
    }


def make_edge_case_tables(source_dir: str) -> dict[str, list[dict]]:
    """Build edge-case tables, reusing channel values from `source_dir` so the stored models give varied scores."""
    source_rows = sorted(
        read_rows(source_dir, "telemetry"),
        key=lambda row: (row["unit_id"], row["cycle"]),
    )
    return make_empty_tables(source_dir) | {
        "telemetry": _make_history_rows(source_rows),
        "telemetry_lines": _make_raw_line_rows(),
        "live_readings": _make_message_rows(source_rows),
        "scenarios": _make_scenario_rows(),
        "prediction_log": _make_prediction_rows(),
        "tuning_trials": _make_trial_rows(),
    }


# Typical and single-cycle histories, one with gaps, and dense, sparse and negative ranges crossing segment boundaries.
CYCLES_BY_UNIT = {
    1: range(1, 91),
    2: [1],
    3: [0],
    4: [*range(5, 30), *range(40, 80, 3)],
    5: range(4040, 4110),
    6: [*range(1, 30), *range(3000, 120_000, 2900), *range(122_870, 122_890)],
    -7: range(-25, 26),
    2**62: range(1, 34),
}


def _make_history_rows(source_rows: list[dict]) -> list[dict]:
    rng, base_rows, rows = random.Random(1), cycle(source_rows[::3]), []
    for unit, cycles in CYCLES_BY_UNIT.items():
        for cycle_num in cycles:
            row = next(base_rows) | {"unit_id": unit, "cycle": cycle_num}
            row["s1"] = 1e6 + round(rng.random(), 2)
            row["s5"] = 22.1 if unit == 1 else row["s5"]
            row["s10"] = 1.88 if unit == 2 else 1.84
            row["s14"] = (
                None
                if unit == 4
                else rng.choice([row["s14"]] * 9 + [None, NAN, INF, -INF])
            )
            rows.append(row)
    rows[7]["op_setting_2"] = None
    # Duplicate the single s10 outlier so that the variance of s10 exceeds the threshold only if duplicates are counted.
    rows += rows[::11] + [row for row in rows if row["unit_id"] == 2] * 150
    rng.shuffle(rows)
    return rows


def _make_message_rows(source_rows: list[dict]) -> list[dict]:
    rng = random.Random(2)
    base_rows = cycle(source_rows[::2])
    message_ids = count(100)
    rows = []
    start = datetime(2024, 3, 1, 23)
    for unit, cycles in CYCLES_BY_UNIT.items():
        for cycle_num in cycles:
            sent_at = start + timedelta(minutes=13 * len(rows))
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                delay = timedelta(days=rng.choice([0, 0, 4]))
                timestamps = {
                    "recorded_at": rng.choice([sent_at] * 30 + [None]),
                    "received_at": sent_at + delay,
                }
                rows.append(
                    next(base_rows)
                    | {
                        "message_id": next(message_ids),
                        "unit_id": unit,
                        "cycle": cycle_num,
                        **timestamps,
                    }
                )
                rows[-1]["s4"] = rng.choice([rows[-1]["s4"]] * 20 + [None, NAN, INF])
    rows[3]["op_setting_1"] = NAN
    rows.append(rows[0] | {"message_id": 1, "unit_id": None})
    rows.append(
        rows[1] | {"message_id": 2, "cycle": None, "recorded_at": datetime(2023, 1, 1)}
    )
    rows += rows[::13] + rows[-2:]
    rng.shuffle(rows)
    return rows


def format_telemetry_line(row: dict, delimiter: str = " ") -> str:
    return delimiter.join(str(row[name]) for name in TABLE_SCHEMAS["telemetry"].names)


def _make_raw_line_rows() -> list[dict]:
    valid_line = format_telemetry_line(make_reading(90, 1))
    lines = [
        *(
            format_telemetry_line(
                make_reading(50, cycle_num), ["  ", "\t"][cycle_num % 2]
            )
            + " \r"
            for cycle_num in range(1, 45)
        ),
        *(
            format_telemetry_line(make_reading(1, cycle_num))
            for cycle_num in (3, 91, 92, 130)
        ),
        format_telemetry_line(make_reading(5, 4095)),
        format_telemetry_line(make_reading(50, 7, s2=1.5)),
        format_telemetry_line(
            make_reading(50, 8, s21="nAn", s20="+.5e1", s19="-2.", s17="1E-2")
        ),
        format_telemetry_line(make_reading(50, 9, s2="1,5")),
        "\t 00090 002 " + valid_line.split(" ", 2)[2].rsplit(" ", 2)[0],
        *(valid_line, valid_line, f"{valid_line} 1", " ".join([valid_line] * 200)),
        *(
            "",
            " \t\r",
            "7",
            "unit cycle",
            "# Prüfstand №4",
            "1" * 19 + " 1",
            "1 1234567890",
            "-1 1",
            "1 1.0",
            "١ 1",
        ),
        *(
            f"91 1 {bad_value}"
            for bad_value in "inf -Infinity 1e999 -nan 1f 1d 0x1p3 . 1e --1 1\v2".split(
                " "
            )
        ),
    ]
    return [
        {
            "line_id": 10 * i,
            "file_name": f"drop {i // 30}.txt",
            "line_no": i % 30 + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_scenario_rows() -> list[dict]:
    override_lists = [
        None,
        [],
        [("roll_mean_s11", 64.2), ("roll_std_s20", 0.4)],
        [("roll_mean_s11", 1e9), ("roll_std_s20", -1e9), ("op_setting_2", 0.5)],
        [
            ("roll_mean_s11", 63.0),
            ("roll_mean_s11", 63.9),
            ("roll_mean_s11", NAN),
            ("roll_mean_s11", None),
        ],
        [
            ("ROLL_MEAN_S11", 64.2),
            (" roll_mean_s11", 64.2),
            (None, 1.0),
            ("s11", 64.2),
            ("cycle", 9.0),
        ],
        [("roll_mean_s14", INF), ("roll_mean_s4", 971.0)] * 40,
    ]
    rows = [
        {
            "scenario_id": scenario_id,
            "cycle": cycle_num,
            "overrides": overrides
            and [{"feature": f, "amount": a} for f, a in overrides],
        }
        for scenario_id, (cycle_num, overrides) in enumerate(
            zip([None, 0, 401, 200, -5, 1, 400], override_lists)
        )
    ]
    rows[2]["overrides"].append(None)
    return rows + rows[2:4]


def _make_prediction_rows() -> list[dict]:
    rng = random.Random(3)
    edge_values = [
        0.0,
        -0.0,
        0.3,
        0.5,
        0.7,
        1.0,
        100 / 199,
        1 / 199,
        198 / 199,
        None,
        NAN,
        -0.1,
        1.5,
    ]
    rows = [
        {
            "row_id": row_id,
            "model": model,
            "failure": rng.choice([row_id % 3 // 2] * 12 + [None, 2]),
            "probability": rng.choice(
                [rng.choice(edge_values), round(rng.random(), 1), rng.random()]
            ),
        }
        for row_id in range(90)
        for model in ("logistic", "tree", "forest", "boosted", "Tree")
        if rng.random() < 0.95
    ]
    rows += [
        {"row_id": row_id, "model": "pilot", "failure": 0, "probability": row_id / 4}
        for row_id in range(3)
    ]
    rows += [{"row_id": 1, "model": "broken", "failure": 1, "probability": None}]
    return rows + rows[::7]


def _make_trial_rows() -> list[dict]:
    trials_by_search = {
        1: [
            ("(8, 4)", 0.1, 0.2, 0.9, 0.8),
            ("(8,4)", 0.1, 0.3, 0.9, 0.8),
            ("(8, 4)", 0.1, 0.2, 0.7, 0.6),
        ],
        2: [
            (None, None, None, 0.99, 0.99),
            ("(4,)", NAN, 0.0, NAN, 0.5),
            ("(2,)", 1 / 3, 0.0, INF, 0.4),
        ],
        3: [
            (text, 5e-324, 0.1, None, 0.1 + 0.2)
            for text in ("", ' a "b", c ', "x\r\ny\n", "\r", "\\N", "层\\", "#")
        ],
        4: [
            ("hidden_layers", -INF, None, None, None),
            ('""', 1e300, -0.0, 0.5, NAN),
            ("null", 0.1, 0.1, 0.5, None),
        ],
    }
    trial_ids = (i << 15 for i in count(1))
    columns = TABLE_SCHEMAS["tuning_trials"].names
    rows = [
        dict(zip(columns, (next(trial_ids), search_id, *trial)))
        for search_id, trials in trials_by_search.items()
        for trial in trials
    ]
    return rows[::-1] + rows[::4]
