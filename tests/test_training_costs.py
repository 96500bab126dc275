"""Test that training and scoring avoid unnecessary computation and memory use. All data is synthetic."""

import gc
import subprocess
import sys
import tracemalloc
import weakref
from collections.abc import Callable

import numpy as np
import pytest
from pyspark import cloudpickle

from tests import fleets
from wearwatch.learning import blocks
from wearwatch.learning import data as training_data

LAYER_WIDTHS = (46, 128, 64, 1)


@pytest.fixture(scope="module")
def split(spark):
    base_exprs = (
        "id AS unit_id",
        "1 AS cycle",
        "int(sin(id) > 0.6) AS failure",
        "'train' AS subset",
    )
    return spark.range(1000, numPartitions=2).selectExpr(
        *base_exprs, "sin(id) AS a", "cos(3 * id) AS b"
    )


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    readings = [
        fleets.make_reading(unit_id, cycle)
        for unit_id in range(4)
        for cycle in range(50)
    ]
    return fleets.write_tables(
        tmp_path_factory.mktemp("fleet"), telemetry=readings, live_readings=[]
    )


@pytest.fixture
def no_stored_copy(monkeypatch):
    monkeypatch.setattr(
        training_data,
        "checkpoint",
        lambda df: pytest.fail("The train rows were stored again."),
    )


def measure_peak_bytes(action: Callable[[], object]) -> int:
    """Return the action's peak memory use in bytes, measured after one warm-up run."""
    action()
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pickled_task_runs_without_package_installed():
    program = "import pickle, sys; sys.modules['wearwatch'] = None; pickle.load(sys.stdin.buffer)(max, 1, 2)"
    subprocess.run(
        [sys.executable, "-c", program],
        input=cloudpickle.dumps(blocks._run_task),
        check=True,
    )
