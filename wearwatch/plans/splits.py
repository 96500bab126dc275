"""Test, validation and explanation splits, and statistics derived from the training set.

All sampling uses one seed and is independent of row order and partitioning, so these jobs return exactly the rows
that the training jobs use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wearwatch.models.model_set import ModelSet
from wearwatch.operators.features import history_features
from wearwatch.operators.labels import build_labelled_readings
from wearwatch.operators.sampling import (
    sample_for_explanation,
    is_validation_row,
    allocate_test_counts,
    split_rows,
    split_units,
)
from wearwatch.operators.scaling import (
    compute_class_weight,
    count_classes,
    fit_scaler,
    scale_features,
)
from wearwatch.operators.screening import select_features
from wearwatch.runtime import create_local_df, materialize
from wearwatch.schema import READING_KEY
from wearwatch.sources.model_store import save_models
from wearwatch.sources.releases import publish
from wearwatch.sources.text import read_histories


def _materialize_labelled_keys(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        build_labelled_readings(read_histories(spark, source)).select(
            *READING_KEY, "failure"
        )
    )


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Split readings 70/30 into training and test sets with exact sizes, stratified by class."""
    return stratified_folds(spark, source).drop("fold")


def stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign training rows to three folds whose sizes differ by at most one, per class and overall."""
    return split_rows(_materialize_labelled_keys(spark, source))


def unit_split(spark: SparkSession, source: str) -> DataFrame:
    """Split 70/30 by unit so that an engine's overlapping readings cannot leak between training and test sets."""
    return split_units(_materialize_labelled_keys(spark, source))


def validation_holdout(spark: SparkSession, source: str) -> DataFrame:
    """Label rows 'fit', 'validation' or 'test', holding out 20% of training rows to early-stop and rank networks."""
    split_df = stratified_split(spark, source)
    is_validation = is_validation_row(split_df.filter("subset = 'train'"))
    subset_col = (
        when(col("subset") == "test", "test")
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    return split_df.withColumn("subset", subset_col)


def sample_test_rows(spark: SparkSession, source: str) -> DataFrame:
    """Sample the 500 test rows used to explain predictions."""
    return sample_for_explanation(
        stratified_split(spark, source).filter("subset = 'test'").drop("subset")
    )


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute ratio and balanced class weights for the training set. Split sizes are exact, so no sampling is needed."""
    class_counts = count_classes(build_labelled_readings(read_histories(spark, source)))
    train_counts = {
        label: train_count
        for label, test_count in allocate_test_counts(class_counts).items()
        if (train_count := class_counts[label] - test_count)
    }
    weight_rows = [
        (
            label,
            count,
            compute_class_weight(train_counts, label, "ratio"),
            compute_class_weight(train_counts, label, "balanced"),
        )
        for label, count in sorted(train_counts.items())
    ]
    return create_local_df(
        spark,
        weight_rows,
        "failure int, train_rows bigint, ratio_weight double, balanced_weight double",
    )


def standardize_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardize all feature rows with the training set's mean and standard deviation, and publish the scaler.

    The features are used only twice and are much larger than the readings, so they are recomputed, not materialized.
    """
    telemetry = read_histories(spark, source)
    feature_set = select_features(telemetry)
    features_df = history_features(telemetry, feature_set).select(
        *READING_KEY, "failure", *feature_set.measures
    )
    split_df = split_rows(features_df, keys=_materialize_labelled_keys(spark, source))
    scaler = fit_scaler(split_df.filter("subset = 'train'"), feature_set.features)
    with publish(spark, output) as release:
        save_models(release, ModelSet(scaler, {}))
    return split_df.select(
        *READING_KEY, "failure", "subset", scale_features(scaler).alias("scaled")
    )
