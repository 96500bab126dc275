"""Helpers for converting Arrow batches to NumPy arrays inside Spark tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wearwatch.functions.columns import array_of

PACKED_COLUMN = "packed_values"


def packed(columns: Sequence[str]) -> Column:
    """Pack numeric columns into one array, which transfers to Python several times faster than dozens of columns."""
    return array_of(columns).alias(PACKED_COLUMN)


def unpack_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `packed` columns as a matrix of shape (columns, rows), with nulls as NaN."""
    values = batch.column(PACKED_COLUMN).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, len(values) // batch.num_rows).T.copy()


def to_vector(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Return a column as a NumPy array, with nulls as NaN."""
    return batch.column(column).to_numpy(zero_copy_only=False)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities. Extreme values saturate at exactly 0 or 1."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))
