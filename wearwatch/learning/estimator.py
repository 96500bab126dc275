"""`pyspark.ml` wrappers for the learners, for use in a `Pipeline` or `CrossValidator`."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wearwatch.functions.columns import predicted_class
from wearwatch.learning.data import TrainingData
from wearwatch.learning.learner import Learner
from wearwatch.models.model_set import ModelSet
from wearwatch.operators.metrics import MACRO_F1, confusion_count_columns
from wearwatch.operators.scoring import score_model


class FailureModel(Model):
    """Adds `probability` and `prediction` columns. Its `model_set` can be saved with `save_models`."""

    def __init__(self, model_set: ModelSet, name: str):
        super().__init__()
        self.model_set, self.name = model_set, name

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_model(dataset, self.model_set, self.name, dataset.columns).select(
            "*", predicted_class()
        )


class FailureClassifier(Estimator):
    """Fits a scaler and a learner on a DataFrame with `unit_id`, `cycle`, `failure` and the given feature columns."""

    learner = Param(Params._dummy(), "learner", "the model family with its settings")
    features = Param(
        Params._dummy(),
        "features",
        "the feature columns, in order",
        TypeConverters.toListString,
    )

    def __init__(self, learner: Learner, features: Sequence[str]):
        super().__init__()
        self._set(learner=learner, features=features)

    def _fit(self, dataset: DataFrame) -> FailureModel:
        learner = self.getOrDefault(self.learner)
        data = TrainingData.from_split(
            dataset.withColumn("subset", lit("train")), self.getOrDefault(self.features)
        )
        return FailureModel(
            data.bundle(**{learner.family: learner.fit(data)}), learner.family
        )


class MacroF1Evaluator(Evaluator):
    """Computes the unweighted mean of both classes' F1. MLlib's F1 is weighted by support, which hides missed failures."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return (
            dataset.agg(*confusion_count_columns())
            .selectExpr(MACRO_F1)
            .collect()[0]
            .macro_f1
        )
