"""Base interface shared by all model families."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import ClassVar, NamedTuple, TypeVar

from wearwatch.learning.data import TrainingData, partition_count
from wearwatch.models.model_set import Model
from wearwatch.runtime import MAX_CONCURRENT_ACTIONS, run_concurrently

Verdict = TypeVar("Verdict")


class FitSpec(NamedTuple):
    """Specification of a single fit: the configured learner and the fold to hold out."""

    learner: "Learner"
    held_out: int | None = None


class Learner(ABC):
    """A model family and its hyperparameters. Subclasses are frozen dataclasses."""

    # Name under which this family's models are saved.
    family: ClassVar[str]

    # Hyperparameters for which the model with a smaller value can be extracted from the model with a larger one.
    nested: ClassVar[tuple[str, ...]] = ()

    @classmethod
    @abstractmethod
    def fit_all(cls, data: TrainingData, specs: Sequence[FitSpec]) -> list[Model]:
        """Fit several models of this family, sharing passes over the data where possible."""

    @classmethod
    def judge_all(
        cls,
        data: TrainingData,
        specs: Sequence[FitSpec],
        evaluate: Callable[[Mapping[FitSpec, Model]], Verdict],
    ) -> list[Verdict]:
        """Fit several models, group them by held-out fold and return only the result of `evaluate` for each group."""
        models_by_fold = defaultdict(dict)
        for spec, model in zip(specs, cls.fit_all(data, specs)):
            models_by_fold[spec.held_out][spec] = model
        return run_concurrently(
            data.spark,
            *(partial(evaluate, models) for models in models_by_fold.values())
        )

    @classmethod
    def fits_at_once(cls, data: TrainingData) -> int:
        """Return the maximum number of independent fits that may run concurrently on this data."""
        return MAX_CONCURRENT_ACTIONS

    def shard_count(self, train_rows: int) -> int | None:
        """Return the preferred partition count for the given training row count, or None if any partitioning works."""
        return partition_count(train_rows)

    def layout(self, train_rows: int) -> int | None:
        """Return the partition count for training rows used by a single fit. Serves as a `PartitionStrategy`."""
        return self.shard_count(train_rows)

    def fit(self, data: TrainingData) -> Model:
        """Fit on all training rows. The model expects features scaled by `data.scaler`."""
        return self.fit_all(data, [FitSpec(self)])[0]

    def cut_from(self, model: Model) -> Model:
        """Extract this learner's model from one fitted with larger values of the `nested` hyperparameters."""
        return model
