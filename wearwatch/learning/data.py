"""Training data preparation: split labelled feature rows, compute their statistics and shuffle them into shards."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from wearwatch.errors import InvalidInputError
from wearwatch.models.model_set import Model, ModelSet
from wearwatch.models.scaler import Scaler
from wearwatch.operators.features import history_features
from wearwatch.operators.metrics import compute_threshold_counts, build_scorecard
from wearwatch.operators.sampling import (
    is_validation_row,
    random_sort_columns,
    split_rows,
)
from wearwatch.operators.scaling import compute_class_weight, count_classes, fit_scaler
from wearwatch.operators.scoring import score_models
from wearwatch.operators.screening import FeatureSet, select_features
from wearwatch.runtime import checkpoint, run_concurrently, materialize
from wearwatch.schema import READING_KEY

# Partition count and size both grow with the training set, until partitions reach this many rows.
MAX_PARTITION_ROWS = 1 << 20
SINGLE_PARTITION_ROWS = 2500

# The `fold` that `TrainingData.with_holdout` assigns to validation rows; the other training rows get 0.
VALIDATION_FOLD = 1

# Maps the training row count to a partition count, or to None to keep the existing partitioning.
PartitionStrategy = Callable[[int], int | None]


def materialize_features(telemetry: DataFrame) -> tuple[DataFrame, FeatureSet]:
    """Select channels and materialize their labelled features, since training reads them many times."""
    feature_set = select_features(telemetry)
    return (
        materialize(
            history_features(telemetry, feature_set).select(
                *READING_KEY, "failure", *feature_set.measures
            )
        ),
        feature_set,
    )


def partition_count(train_rows: int) -> int:
    """Return the default number of partitions for the given training row count."""
    return math.ceil(
        max(
            math.sqrt(train_rows / SINGLE_PARTITION_ROWS),
            train_rows / MAX_PARTITION_ROWS,
        )
    )


def keep_partitioning(train_rows: int) -> None:
    """Keep the existing partitioning of the training rows when used as a `PartitionStrategy`."""
    return None


def _apply_partitioning(train: DataFrame, partitions: int) -> DataFrame:
    sort_cols = random_sort_columns("shard")
    return train.repartition(partitions, sort_cols[0]).sortWithinPartitions(*sort_cols)


@dataclass(frozen=True)
class TrainingData:
    """The full dataset (`rows`, with a `subset` column), its `train` split and statistics computed from that split.

    Training rows are partitioned and sorted by a hash of their key. The number of `partitions` depends only on the row
    count, so fits are reproducible up to rounding error, regardless of input partitioning or cluster size.
    Learners that only sum over the rows, or read them just once, can keep the existing partitioning instead.
    """

    rows: DataFrame
    train: DataFrame
    partitions: int
    scaler: Scaler
    class_rows: dict[int, int]
    target: str = "failure"
    is_laid_out: bool = True

    @classmethod
    def from_histories(
        cls, telemetry: DataFrame, layout: PartitionStrategy = partition_count
    ) -> "TrainingData":
        """Build features from run-to-failure histories, split them by row and assign folds."""
        features_df, feature_set = materialize_features(telemetry)
        return cls.from_split(
            split_rows(features_df), feature_set.features, layout=layout
        )

    @classmethod
    def from_split(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target: str = "failure",
        layout: PartitionStrategy = partition_count,
    ) -> "TrainingData":
        """Build training data from materialized feature rows with `failure`, `subset` and, for cross-validation, `fold`.

        Neural networks can also learn a different `target` in [0, 1], which does not require both classes. `layout`
        maps the training row count to a partition count; passing a network's `shard_count` avoids a second shuffle.
        """
        train_df = rows.filter("subset = 'train'")
        class_counts = count_classes(train_df)
        if len(class_counts) < (2 if target == "failure" else 1):
            found = (
                f"only readings with failure {min(class_counts)}"
                if class_counts
                else "no readings"
            )
            raise InvalidInputError(
                f"Fitting needs train rows of both classes, but they hold {found}."
            )

        row_count = sum(class_counts.values())
        partitions = layout(row_count)
        fold_expr = "fold" if "fold" in rows.columns else "0 AS fold"
        projected_df = train_df.selectExpr(
            *dict.fromkeys([*READING_KEY, "failure", target, fold_expr, *features])
        )
        if partitions is None:
            scaler = fit_scaler(train_df, features)
            return cls(
                rows,
                projected_df,
                projected_df.rdd.getNumPartitions(),
                scaler,
                class_counts,
                target,
                is_laid_out=False,
            )
        partitioned_df, scaler = run_concurrently(
            rows.sparkSession,
            lambda: checkpoint(_apply_partitioning(projected_df, partitions)),
            lambda: fit_scaler(train_df, features),
        )
        return cls(rows, partitioned_df, partitions, scaler, class_counts, target)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def features(self) -> Sequence[str]:
        """The feature names, in model input order."""
        return self.scaler.features

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_rows.values())

    @property
    def test(self) -> DataFrame:
        """The test split, which must not be used for training or hyperparameter tuning."""
        return self.rows.filter("subset = 'test'")

    def weights(self, weighting: str) -> tuple[float, float]:
        """Return the class weights for healthy and near-failure training rows."""
        return compute_class_weight(
            self.class_rows, 0, weighting
        ), compute_class_weight(self.class_rows, 1, weighting)

    def in_partitions(self, num_partitions: int) -> "TrainingData":
        """Return the data with the training rows repartitioned into `num_partitions`, unless they already are."""
        if self.is_laid_out and num_partitions == self.partitions:
            return self
        return replace(
            self,
            train=_apply_partitioning(self.train, num_partitions),
            partitions=num_partitions,
            is_laid_out=True,
        )

    def coalesced(self, max_rows: int) -> "TrainingData":
        """Coalesce the training rows to one partition per core, or a multiple of that to stay within about `max_rows` each.

        This does not shuffle. It suits many short passes whose results do not depend on the partitioning.
        """
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(
            self.partitions, cores * math.ceil(self.train_rows / (cores * max_rows))
        )
        return replace(
            self, train=self.train.coalesce(num_partitions), partitions=num_partitions
        )

    def with_holdout(self) -> "TrainingData":
        """Return a copy with the folds replaced by a two-fold train/validation split."""
        fold = when(is_validation_row(self.train), VALIDATION_FOLD).otherwise(0)
        return replace(self, train=self.train.withColumn("fold", fold))

    def bundle(self, **models: Model) -> ModelSet:
        """Bundle models fitted on this data with its scaler."""
        return ModelSet(self.scaler, models)

    def judge(self, model_set: ModelSet) -> DataFrame:
        """Evaluate each model on the test split and return the scorecard."""
        return build_scorecard(
            compute_threshold_counts(score_models(self.test, model_set, ["failure"]))
        )
