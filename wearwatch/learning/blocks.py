"""Training rows cached as NumPy blocks, for learners that make hundreds of passes over the data.

This is the only place where RDDs are used. A pass over cached blocks needs no row conversion, and `treeReduce` sums
the array-valued results on the executors.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from wearwatch.functions.batches import packed, unpack_matrix
from wearwatch.learning.data import TrainingData
from wearwatch.runtime import compilable_stages

BLOCK_ROWS = 1 << 15

# Approximate number of partial results combined at each node of the tree reduction.
REDUCE_FAN_IN = 24

# PySpark compresses cached data at the serialised storage levels, so every pass would have to decompress all rows.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Below the number of objects created by a worker's imports, but far above the number created by a task.
GC_FREEZE_THRESHOLD = 20_000


class Block(NamedTuple):
    """The encoded features, targets and folds of consecutive training rows in a shard."""

    features: np.ndarray
    target: np.ndarray
    fold: np.ndarray

    def outside(self, fold: int | None) -> np.ndarray:
        """Return the indices of the rows that are not in the given fold."""
        return np.flatnonzero(self.fold != (-1 if fold is None else fold))

    def weights(self, class_weights: np.ndarray) -> np.ndarray:
        """Return per-row sample weights, given the class weights for targets 0 and 1."""
        return class_weights[0] * (1 - self.target) + class_weights[1] * self.target


def build_row_blocks(data: TrainingData, encode: Callable[[np.ndarray], Any]) -> RDD:
    """Split the training rows into blocks, applying `encode` to each block's unscaled (features, rows) matrix.

    Rows are encoded as they arrive from Arrow, so only the encoded data is sent downstream.
    """
    split_fn = partial(
        _split_into_blocks, width=2 + len(data.features), size=BLOCK_ROWS, encode=encode
    )
    pickled_df = data.train.select(
        packed([data.target, "fold", *data.features])
    ).mapInArrow(split_fn, "block binary")
    with compilable_stages(data.spark):
        return pickled_df.rdd.map(lambda row: Block(*pickle.loads(row[0])))


@contextmanager
def cached_blocks(
    data: TrainingData, encode: Callable[[np.ndarray], np.ndarray]
) -> Iterator[RDD]:
    """Cache the result of `build_row_blocks` on the executors. Lost blocks are recomputed from the stored rows."""
    blocks = build_row_blocks(data, encode).persist(BLOCK_STORAGE_LEVEL)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], width: int, size: int, encode: Callable
) -> Iterator[pa.RecordBatch]:
    def serialize_block(matrix: np.ndarray) -> pa.RecordBatch:
        block = (
            encode(matrix[2:]),
            matrix[0].astype(np.float32),
            matrix[1].astype(np.int8),
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffer = np.empty((width, 0))
    for batch in batches:
        buffer = np.hstack([buffer, unpack_matrix(batch)])
        while buffer.shape[1] >= size:
            yield serialize_block(buffer[:, :size])
            buffer = buffer[:, size:]
    if buffer.size:
        yield serialize_block(buffer)


def sum_over_blocks(
    blocks: RDD, compute: Callable[[Any], list[np.ndarray]]
) -> list[np.ndarray]:
    """Apply `compute` to each block and sum the resulting lists of arrays element-wise, in a single pass."""
    return sum_over_shards(blocks, lambda _, shard_blocks: map(compute, shard_blocks))


def sum_over_shards(
    blocks: RDD, compute: Callable[[int, Iterable], Iterable[list[np.ndarray]]]
) -> list[np.ndarray]:
    """Like `sum_over_blocks`, but `compute` receives a shard's index and all of its blocks in order."""
    partials = blocks.mapPartitionsWithIndex(partial(_run_task, compute))
    depth = math.ceil(math.log(blocks.getNumPartitions(), REDUCE_FAN_IN))
    return (
        partials.treeReduce(_add_elementwise, depth)
        if depth > 1
        else partials.reduce(_add_elementwise)
    )


def _run_task(
    compute: Callable[[int, Iterable], Iterable], shard: int, blocks: Iterable
) -> Iterable:
    _freeze_gc_after_imports()
    return compute(shard, blocks)


def _freeze_gc_after_imports() -> None:
    """Exclude objects created by imports from future garbage collection.

    Workers run the collector after every task, and traversing all imported modules takes longer than a short pass.
    Only imports create enough objects to exceed the threshold, so garbage from later tasks is still collected.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _add_elementwise(
    first: list[np.ndarray], second: list[np.ndarray]
) -> list[np.ndarray]:
    return [a + b for a, b in zip(first, second, strict=True)]
