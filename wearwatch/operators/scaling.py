"""Feature standardisation and class weighting, fitted on the training set only."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from wearwatch.functions.columns import array_of, double_sql
from wearwatch.models.scaler import Scaler
from wearwatch.operators.reshape import collect_summary

CENTER_AGG = "if(max(value) > min(value), avg(value), max(value)) AS center"
SPREAD_AGG = "if(max(value) > min(value), stddev_pop(value), 1) AS spread"


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit each feature's mean and population standard deviation. Constant features get spread 1 and scale to 0."""
    stats = collect_summary(train, features, CENTER_AGG, SPREAD_AGG)
    params = [
        (stats[name].center, stats[name].spread) if stats else (0.0, 1.0)
        for name in features
    ]
    return Scaler(tuple(features), *np.array(params).T)


def scale_features(scaler: Scaler) -> Column:
    """Return an array of the standardised features in the scaler's order. Assumes there are no missing values."""
    params = zip(scaler.features, scaler.center, scaler.spread)
    return array_of(
        f"({name} - {double_sql(center)}) / {double_sql(spread)}"
        for name, center, spread in params
    )


def count_classes(labelled: DataFrame) -> dict[int, int]:
    """Return the row count for each failure label present in the data."""
    return dict(map(tuple, labelled.groupBy("failure").count().collect()))


def compute_class_weight(
    class_counts: Mapping[int, int], label: int, weighting: str
) -> float:
    """Return a class's sample weight: 'ratio' upweights failures to the healthy total, 'balanced' gives each half."""
    match weighting:
        case "none":
            return 1.0
        case "ratio":
            return class_counts.get(0, 0) / class_counts[1] if label else 1.0
        case "balanced":
            return sum(class_counts.values()) / (2 * class_counts[label])
    raise ValueError(
        f"Unknown class weighting '{weighting}'; use 'none', 'ratio' or 'balanced'."
    )
