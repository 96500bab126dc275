"""Jobs that evaluate classifiers from the prediction log.

Duplicate rows are counted once. Metrics only use rows with a label of 0 or 1 and a probability in [0, 1].
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.model_set import MAIN_MODELS
from wearwatch.operators import metrics
from wearwatch.operators.scoring import assign_risk_bands
from wearwatch.sources.releases import publish
from wearwatch.sources.tables import read_table


def _read_valid_predictions(spark: SparkSession, source: str) -> DataFrame:
    return metrics.get_valid_predictions(read_table(spark, source, "prediction_log"))


def risk_bands(spark: SparkSession, source: str) -> DataFrame:
    """Map logged probabilities to the nominal, caution and critical risk bands, including unlabelled rows."""
    return assign_risk_bands(read_table(spark, source, "prediction_log"))


def classification_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, and per-class and macro-averaged F1."""
    return metrics.classification_report(_read_valid_predictions(spark, source))


def log_loss(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's log loss, both unweighted and with the class weights used in training."""
    return metrics.compute_log_loss(_read_valid_predictions(spark, source))


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's ROC curve, starting at the origin, with one point per distinct score."""
    return metrics.compute_roc_points(
        metrics.compute_threshold_counts(_read_valid_predictions(spark, source))
    )


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.compute_exact_auc(
        metrics.compute_threshold_counts(_read_valid_predictions(spark, source))
    )


def approx_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's AUC from 200 fixed thresholds, with a guaranteed error bound."""
    return metrics.compute_binned_auc(_read_valid_predictions(spark, source))


def detection_at_false_alarm_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's true positive rate at the threshold whose false positive rate is closest to 20%."""
    return metrics.find_operating_point(
        metrics.compute_threshold_counts(_read_valid_predictions(spark, source))
    )


def compare_models(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the four main classifiers using only the readings that all of them scored, and publish their ROC points."""
    threshold_counts = metrics.compute_threshold_counts(
        metrics.get_common_predictions(
            read_table(spark, source, "prediction_log"), MAIN_MODELS
        )
    )
    ranking = metrics.rank_models(
        metrics.build_scorecard(threshold_counts).select(
            "model", "scored", "macro_f1", "auc"
        )
    )
    with publish(spark, output) as release:
        return release.write_all(
            ranking=ranking, roc_points=metrics.compute_roc_points(threshold_counts)
        )["ranking"]
