"""Test that streaming results are independent of batch boundaries, arrival order, restarts, replays and compaction."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import fleets
from wearwatch.errors import InvalidInputError
from wearwatch.runtime import create_local_df
from wearwatch.schema import CHANNELS
from wearwatch.streaming import intake, live_risk, monitoring
from wearwatch.streaming.feed import Pace
from wearwatch.streaming.message_log import LoggedBatch, CycleRanges, get_latest_window

INPUT_TABLE_BY_JOB = {
    live_risk.stream_critical_alerts: "live_readings",
    live_risk.stream_rolling_features: "live_readings",
    live_risk.stream_unit_risk: "live_readings",
    intake.stream_ingest_lines: "telemetry_lines",
    intake.stream_upsert_readings: "live_readings",
    monitoring.stream_daily_sensor_health: "live_readings",
    monitoring.stream_model_metrics: "prediction_log",
    monitoring.stream_scenario_scores: "scenarios",
}


def shuffled(rows: list[dict]) -> list[dict]:
    return random.Random(7).sample(rows, len(rows))


def mostly_in_order(rows: list[dict]) -> list[dict]:
    """Interleave all units' messages in cycle order, delaying a few by a fraction of the unit's lifetime."""
    rng = random.Random(8)

    def arrival_time(row: dict) -> float:
        cycles = list(fleets.CYCLES_BY_UNIT.get(row["unit_id"], ()))
        send_time = (
            cycles.index(row["cycle"]) / len(cycles) if row["cycle"] in cycles else 0.0
        )
        return send_time + (rng.uniform(0.1, 0.4) if rng.random() < 0.04 else 0.0)

    return sorted(rows, key=arrival_time)


HISTORY_DEPENDENT_JOBS = [
    live_risk.stream_critical_alerts,
    live_risk.stream_rolling_features,
    live_risk.stream_unit_risk,
]
CASES = [(job, mostly_in_order) for job in HISTORY_DEPENDENT_JOBS] + [
    (job, shuffled) for job in INPUT_TABLE_BY_JOB
]


def run_with_a_crash(spark, job, order_rows, fleet_dir: str, work_dir: Path):
    """Stream the input as four files, simulating a crash by deleting the third batch's checkpoint commit."""
    input_table = INPUT_TABLE_BY_JOB[job]
    output_dir = work_dir / "out"
    static_tables = {
        name: fleets.read_rows(fleet_dir, name)
        for name in ("telemetry", *fleets.MODEL_TABLES)
    }
    source = fleets.write_tables(work_dir / "in", **static_tables)
    input_dir = Path(source, f"{input_table}.parquet")
    rows = order_rows(fleets.read_rows(fleet_dir, input_table))
    input_dir.mkdir()

    def write_parts_and_run(*parts: int):
        for part in parts:
            part_rows = rows[len(rows) * part // 4 : len(rows) * (part + 1) // 4]
            pq.write_table(
                fleets.to_arrow_table(input_table, part_rows),
                input_dir / f"{part}.parquet",
            )
        return job(spark, source, str(output_dir), pace=Pace(files_per_batch=1))

    write_parts_and_run(0, 1, 2)
    commit_files = [
        *output_dir.glob("**/_progress/commits/2"),
        *output_dir.glob("**/_progress/commits/.2.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    return write_parts_and_run(3), output_dir


def test_latest_window_limit_is_applied_before_shuffle(spark, capsys):
    get_latest_window(
        spark.range(99).selectExpr("id % 2 AS unit_id", "int(id) AS cycle")
    ).explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def make_unit_messages(spark, first_cycle: int, last_cycle: int, day: int = 1):
    """Build synthetic messages for one unit over an inclusive range of cycles."""
    channel_exprs = (
        f"double(hash(id, {day}) % 100) AS {channel}" for channel in CHANNELS
    )
    key_exprs = (
        "7L AS unit_id",
        "int(id) AS cycle",
        f"timestamp_ntz'2024-01-0{day}' AS received_at",
        "id AS message_id",
    )
    return spark.range(first_cycle, last_cycle + 1).selectExpr(
        *key_exprs, *channel_exprs
    )


def test_late_message_recomputes_rolling_features_from_neighbouring_cycles_only(
    spark, tmp_path
):
    LoggedBatch(
        spark, str(tmp_path), make_unit_messages(spark, 1, 50_000), 0
    ).store_units()
    batch = LoggedBatch(
        spark, str(tmp_path), make_unit_messages(spark, 4100, 4100, day=2), 1
    )
    assert sorted(row.cycle for row in batch.context().collect()) == sorted(
        [*range(4081, 4120), 4100]
    )
    assert sorted(
        row.cycle for row in batch.revised_features(live_risk.ALL_SENSORS).collect()
    ) == [*range(4100, 4120)]


def test_cycle_ranges_around_late_messages_are_pushed_down_to_scan(
    spark, tmp_path, capsys, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    make_unit_messages(spark, 1, 9000).write.parquet(f"{tmp_path}/log")
    keys_df = create_local_df(
        spark, [(7, 4100), (7, 4110), (8, -3)], "unit_id long, cycle int"
    )
    selected_df = CycleRanges(keys_df).select(spark.read.parquet(f"{tmp_path}/log"))
    selected_df.explain()
    assert (
        "GreaterThanOrEqual(cycle,4096),LessThanOrEqual(cycle,8191)),EqualTo(unit_id,7)"
        in capsys.readouterr().out
    )
    assert selected_df.count() == 11


def test_message_stream_rejects_text_files_with_clear_error(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("1 1 0.5\n")
    with pytest.raises(InvalidInputError, match="live_readings takes Parquet"):
        intake.stream_upsert_readings(spark, str(tmp_path))


def test_streaming_single_text_file_ignores_sibling_files(spark, tmp_path):
    for name in ("one.txt", "other.txt"):
        (tmp_path / name).write_text("1 1 0.5\n")
    assert intake.stream_ingest_lines(spark, str(tmp_path / "one.txt")).collect() == [
        ("one.txt", 1, 0, 1, 0)
    ]
