"""Scoring of feature rows with fitted models. Features are matched by name, and scoring needs no shuffle."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from wearwatch.functions.columns import predicted_class, risk_band, risk_percent
from wearwatch.models.model_set import ModelSet
from wearwatch.models.scaler import Scaler
from wearwatch.operators.feature_rows import FeatureRows
from wearwatch.schema import DOUBLE, READING_KEY, build_schema

ModelInput = DataFrame | FeatureRows


def map_scaled_batches(
    rows: ModelInput,
    scaler: Scaler,
    keep_cols: Sequence[str],
    output_schema: StructType,
    batch_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> DataFrame:
    """Apply `batch_fn` to each batch's scaled (features, rows) matrix and return `keep_cols` plus its outputs."""
    feature_rows = FeatureRows.of(rows, scaler.features)
    feature_indices = [feature_rows.features.index(name) for name in scaler.features]
    return feature_rows.map(
        keep_cols,
        output_schema,
        lambda matrix: batch_fn(scaler.scale(matrix[feature_indices])),
    )


def score_model(
    rows: ModelInput,
    model_set: ModelSet,
    model_name: str,
    keep_cols: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Predict each row's failure `probability` with a single model."""
    model = model_set[model_name]
    return map_scaled_batches(
        rows,
        model_set.scaler,
        keep_cols,
        build_schema(probability=DOUBLE),
        lambda x: [model.probability(x)],
    )


def score_models(
    rows: ModelInput, model_set: ModelSet, keep_cols: Sequence[str] = READING_KEY
) -> DataFrame:
    """Score with all models in one pass, returning a `probability` and `prediction` per input row and `model`."""
    models = dict(model_set.models)

    def predict_batch(scaled: np.ndarray) -> list[np.ndarray]:
        return [model.probability(scaled) for model in models.values()]

    wide_df = map_scaled_batches(
        rows,
        model_set.scaler,
        keep_cols,
        build_schema(**dict.fromkeys(models, DOUBLE)),
        predict_batch,
    )
    return wide_df.unpivot(
        list(keep_cols), list(models), "model", "probability"
    ).select("*", predicted_class())


def assign_risk_bands(prediction_log: DataFrame) -> DataFrame:
    """Deduplicate logged predictions and derive risk percentage, band and class (null without a valid probability)."""
    valid_probability = when(col("probability").between(0, 1), col("probability"))
    deduplicated_df = prediction_log.groupBy("row_id", "model").agg(
        F.max(valid_probability).alias("probability")
    )
    return deduplicated_df.select(
        "row_id", "model", risk_percent(), risk_band(), predicted_class()
    )
