"""Test the command-line interface."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests import fleets
from wearwatch.cli import main


def test_prints_result(spark, small_fleet, capsys):
    assert main(["class_distribution", small_fleet]) == 0
    assert "size_rank" in capsys.readouterr().out


def test_runs_stream_and_writes_result(spark, small_fleet, tmp_path):
    options = [
        "--output",
        str(tmp_path / "out"),
        "--files-per-batch",
        "1",
        "--result",
        str(tmp_path / "result"),
    ]
    assert main(["stream_model_metrics", small_fleet, *options]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_stream_with_interval_processes_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "feed"
    result_dir = tmp_path / "result"
    input_dir.mkdir()

    def write_input_file(row_id: int) -> None:
        true_positive = {
            "row_id": row_id,
            "model": "tree",
            "failure": 1,
            "probability": 0.9,
        }
        pq.write_table(
            fleets.to_arrow_table("prediction_log", [true_positive]),
            input_dir / "_unfinished",
        )
        (input_dir / "_unfinished").rename(input_dir / f"{row_id}.parquet")

    write_input_file(1)
    options = [
        "--output",
        str(tmp_path / "out"),
        "--interval",
        "200 milliseconds",
        "--result",
        str(result_dir),
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(main, ["stream_model_metrics", str(input_dir), *options])
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_file(2)
            while query.isActive and query.lastProgress.batchId < 1:
                time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result() == 0
    assert spark.read.parquet(str(result_dir)).first().tp == 2
