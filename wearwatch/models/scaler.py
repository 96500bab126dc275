"""The ordered feature list of a model set, with the standardization parameters for each feature."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Scaled values are clipped to this magnitude so that their weighted sums cannot overflow.
MAX_SCALED_VALUE = 1e150


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardizes feature i as (value - center[i]) / spread[i]. Missing and non-finite values map to 0."""

    features: Sequence[str]
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Scaler":
        """Build a scaler from rows of a `model_features` table."""
        table = table.sort_by("ordinal")
        return cls(
            tuple(table["feature"].to_pylist()),
            table["center"].to_numpy(),
            table["spread"].to_numpy(),
        )

    def to_table(self) -> pa.Table:
        """Convert the scaler to rows of a `model_features` table."""
        ordinals = np.arange(len(self.features))
        return pa.table(
            {
                "feature": self.features,
                "ordinal": ordinals,
                "center": self.center,
                "spread": self.spread,
            }
        )

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Standardize a matrix of shape (features, rows)."""
        with np.errstate(over="ignore"):
            scaled = values - self.center[:, None]
            scaled /= self.spread[:, None]
        scaled[~np.isfinite(values)] = 0
        return scaled.clip(-MAX_SCALED_VALUE, MAX_SCALED_VALUE, out=scaled)
