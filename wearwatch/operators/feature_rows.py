"""Lazily computed features, processed as matrices in Spark's Python workers.

Rolling windows, scoring and explanations all operate on Arrow batches. Run separately, each step would serialize its
rows back to the JVM. Deferring feature computation until the consumer is known fuses them into a single round trip.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from wearwatch.functions.batches import PACKED_COLUMN, packed, unpack_matrix
from wearwatch.schema import DOUBLE

# A partition's record batches, each paired with its feature matrix of shape (features, rows).
FeatureBatches = Iterator[tuple[pa.RecordBatch, np.ndarray]]


@dataclass(frozen=True)
class FeatureRows:
    """A DataFrame (`rows`) and a function (`derives`) that computes its `features` from the `inputs` columns."""

    rows: DataFrame
    features: Sequence[str]
    inputs: Sequence[str]
    derives: Callable[[Iterable[pa.RecordBatch]], FeatureBatches]

    @classmethod
    def of(
        cls, source: "DataFrame | FeatureRows", features: Sequence[str]
    ) -> "FeatureRows":
        """Wrap a DataFrame, or return an existing instance unchanged. Either must provide all of `features`."""
        if isinstance(source, cls):
            return source
        return cls(
            source.select("*", packed(features)),
            features,
            [PACKED_COLUMN],
            _unpack_batches,
        )

    def select(self, *columns: str) -> DataFrame:
        """Select the given columns and features. Missing feature values are null."""
        return self.map(columns, StructType(), lambda matrix: ())

    def map(
        self,
        keep_cols: Sequence[str],
        output_schema: StructType,
        compute_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
    ) -> DataFrame:
        """Apply `compute_fn` to each feature matrix and append its outputs to the columns and features in `keep_cols`."""
        source_fields = {field.name: field for field in self.rows.schema}
        feature_indices = {
            name: self.features.index(name)
            for name in keep_cols
            if name not in source_fields
        }
        schema = StructType(
            [source_fields.get(name, StructField(name, DOUBLE)) for name in keep_cols]
            + output_schema.fields
        )
        derive_fn = self.derives
        names = schema.names
        output_types = [to_arrow_type(field.dataType) for field in output_schema]

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, matrix in derive_fn(batches):
                selected = [
                    (
                        _to_nullable_array(matrix[feature_indices[name]])
                        if name in feature_indices
                        else batch.column(name)
                    )
                    for name in keep_cols
                ]
                results = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        compute_fn(matrix), output_types, strict=True
                    )
                ]
                yield pa.RecordBatch.from_arrays(selected + results, names)

        required_cols = dict.fromkeys(
            [*self.inputs, *(name for name in keep_cols if name in source_fields)]
        )
        return self.rows.select(*required_cols).mapInArrow(process_batches, schema)


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> FeatureBatches:
    return ((batch, unpack_matrix(batch)) for batch in batches)


def _to_nullable_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, from_pandas=bool(np.isnan(values).any()))
