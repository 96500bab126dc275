"""Test each model family against a simple single-machine reference implementation."""

import gc
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from wearwatch.functions.batches import sigmoid
from wearwatch.learning import blocks
from wearwatch.learning import data as training_data
from wearwatch.learning.data import TrainingData

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build synthetic rows with twelve values per feature, so binning is lossless. Failure depends on a and b."""
    rng, num_rows = np.random.default_rng(5), 1800
    table = pd.DataFrame(
        rng.integers(0, 12, (num_rows, 3)).astype(float), columns=FEATURES
    )
    risk = sigmoid(1.5 * (table.a - 9) + 0.9 * np.abs(table.b - 6) - 2)
    return table.assign(
        unit_id=np.arange(num_rows),
        cycle=1,
        failure=(rng.random(num_rows) < risk).astype("int32"),
        subset=np.where(np.arange(num_rows) < 1200, "train", "test"),
        fold=np.arange(num_rows) % 3,
    )


def prepare_training_data(
    spark, table: pd.DataFrame, num_partitions: int = 2
) -> TrainingData:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_data, "MAX_PARTITION_ROWS", 400)
        return TrainingData.from_split(
            spark.createDataFrame(table).repartition(num_partitions), FEATURES
        )


@pytest.fixture(scope="module")
def data(spark, table) -> TrainingData:
    return prepare_training_data(spark, table)


@pytest.fixture(scope="module")
def train(table) -> pd.DataFrame:
    return table[table.subset == "train"]


def scaled(data: TrainingData, pdf: pd.DataFrame) -> np.ndarray:
    return data.scaler.scale(pdf[FEATURES].to_numpy().T)


def auc(labels, scores) -> float:
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2)


def test_block_aggregation_freezes_most_gc_objects_on_workers(spark):
    rdd = spark.sparkContext.parallelize(range(2), 2)
    tracked_count, frozen_count = blocks.sum_over_blocks(
        rdd, lambda _: [len(gc.get_objects()), gc.get_freeze_count()]
    )
    assert tracked_count < frozen_count
