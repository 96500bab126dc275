"""Classification metrics from `failure` labels and predicted `probability`, per model or any other grouping."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    when,
    zeroifnull,
)

from wearwatch.functions.columns import double_sql, desc_with_tolerance
from wearwatch.operators.reshape import stack_rows
from wearwatch.operators.running import add_running_totals
from wearwatch.policy import DECISION_THRESHOLD

BY_MODEL = ("model",)
IS_VALID_PREDICTION = "failure IN (0, 1) AND probability BETWEEN 0 AND 1"

# Probabilities are clipped to [LOSS_CLIP, 1 - LOSS_CLIP] so that log loss is always finite.
LOSS_CLIP = 1e-7

_F1_FAILURE = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"
_F1_HEALTHY = "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0)"
MACRO_F1 = f"({_F1_FAILURE} + {_F1_HEALTHY}) / 2 AS macro_f1"


def get_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have a known label and a probability in [0, 1]."""
    return log_df.filter(IS_VALID_PREDICTION).dropDuplicates(["row_id", "model"])


def get_common_predictions(log_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the given models' valid predictions, restricted to readings that all of them scored.

    Pivoting to one row per reading also removes duplicates, so only one shuffle is needed.
    """
    pivot_cols = [
        F.max(when(col("model") == model, col(name))).alias(f"{name}_{i}")
        for i, model in enumerate(models)
        for name in ("failure", "probability")
    ]
    pivoted_df = (
        log_df.filter(IS_VALID_PREDICTION)
        .filter(col("model").isin(*models))
        .groupBy("row_id")
        .agg(*pivot_cols)
        .dropna()
    )
    row_exprs = [(i, f"failure_{i}", f"probability_{i}") for i in range(len(models))]
    predictions_df = pivoted_df.select(
        "row_id", stack_rows(row_exprs, "model", "failure", "probability")
    )
    return predictions_df.withColumn("model", get(lit(list(models)), "model"))


def confusion_count_columns(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates, predicting failure when `probability > threshold`."""
    predicted_positive = f"probability > {double_sql(threshold)}"
    return [
        expr(f"count_if(failure = 1 AND {predicted_positive}) AS tp"),
        expr(f"count_if(failure = 0 AND {predicted_positive}) AS fp"),
        expr(f"count_if(failure = 1 AND NOT {predicted_positive}) AS fn"),
        expr(f"count_if(failure = 0 AND NOT {predicted_positive}) AS tn"),
    ]


def classification_report(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. Macro F1 weights classes equally despite imbalance."""
    return (
        scored_df.groupBy(*by)
        .agg(*confusion_count_columns())
        .selectExpr(
            "*",
            "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
            f"{_F1_FAILURE} AS f1_failure",
            f"{_F1_HEALTHY} AS f1_healthy",
            MACRO_F1,
        )
    )


def row_log_loss() -> Column:
    """Return the per-row log loss: the negative natural log of the clipped probability of the true class."""
    true_class_prob = "if(failure = 1, probability, 1 - probability)"
    return expr(
        f"-ln(greatest({double_sql(LOSS_CLIP)}, least({double_sql(1 - LOSS_CLIP)}, {true_class_prob})))"
    )


def compute_log_loss(scored_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute mean log loss, both unweighted and class-balanced (the mean of the per-class means)."""
    return (
        scored_df.withColumn("loss", row_log_loss())
        .groupBy(*by)
        .agg(
            count("*").alias("scored"),
            avg("loss").alias("log_loss"),
            expr(
                "(avg(if(failure = 0, loss, NULL)) + avg(if(failure = 1, loss, NULL))) / 2 AS weighted_log_loss"
            ),
        )
    )


def _count_by_class(
    scored_df: DataFrame, by: Sequence[str], bucket: Column
) -> DataFrame:
    return scored_df.groupBy(*by, bucket).agg(
        expr("count_if(failure = 1) AS positives"),
        expr("count_if(failure = 0) AS negatives"),
    )


def compute_threshold_counts(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, score_col: str = "probability"
) -> DataFrame:
    """Count positives and negatives for each distinct score (`threshold`): at it, at or above it, and in total.

    The scores are evaluated only once; the ROC functions below are cheap to derive from the result.
    """
    counts_df = _count_by_class(
        scored_df, by, col(score_col).alias("threshold")
    ).withColumn("points", lit(1))
    return add_running_totals(
        counts_df,
        by,
        "threshold",
        ["positives", "negatives", "points"],
        descending=True,
    )


def _compute_roc_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return false and true positive counts at each threshold, with the ROC origin added as point 0."""
    points_df = counts_df.selectExpr(
        "*",
        "explode(if(points_so_far = 1, array(0L, 1L), array(points_so_far))) AS point",
    )
    return points_df.selectExpr(
        *by,
        "point",
        "if(point = 0, NULL, threshold) AS threshold",
        "if(point = 0, 0, negatives_so_far) AS fp",
        "if(point = 0, 0, positives_so_far) AS tp",
        "negatives_total",
        "positives_total",
    )


_ROC_RATES = (
    "try_divide(fp, negatives_total) AS fpr",
    "try_divide(tp, positives_total) AS tpr",
)


def compute_roc_points(counts_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the full ROC curve from `compute_threshold_counts` output. The rate for an absent class is null."""
    return _compute_roc_counts(counts_df, by).selectExpr(
        *by, "point", "threshold", *_ROC_RATES
    )


def find_operating_point(
    counts_df: DataFrame,
    target_fpr: Fraction = Fraction(1, 5),
    by: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Find the ROC point nearest `target_fpr`, using integer arithmetic. Ties go to lower FPR, then higher TPR."""
    distance = (
        f"abs(fp * {target_fpr.denominator} - negatives_total * {target_fpr.numerator})"
    )
    nearest = expr(
        f"min_by(struct(threshold, {', '.join(_ROC_RATES)}), struct({distance}, fp, -tp)) AS nearest"
    )
    points_df = _compute_roc_counts(counts_df, by).filter(
        "negatives_total > 0 AND positives_total > 0"
    )
    return points_df.groupBy(*by).agg(nearest).select(*by, "nearest.*")


def _pair_fraction_sql(pair_count_sql: str) -> str:
    """Return SQL for a summed pair count as a fraction of all positive-negative pairs. Uses doubles to avoid overflow."""
    return f"try_divide(sum({pair_count_sql}), double(sum(positives)) * sum(negatives))"


_AUC = _pair_fraction_sql(
    "positives * (negatives_total - negatives_so_far + negatives / 2)"
)


def compute_exact_auc(counts_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute exact AUC from `compute_threshold_counts` output. Ties count as half; AUC is null if a class is absent."""
    return counts_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        expr(f"{_AUC} AS auc"),
    )


def build_scorecard(
    counts_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the `scored` row count, confusion counts, macro F1 and exact AUC from `compute_threshold_counts` output."""
    predicted_positive = f"threshold > {double_sql(threshold)}"
    totals_df = counts_df.groupBy(*by).agg(
        expr(f"sum(if({predicted_positive}, positives, 0)) AS tp"),
        expr(f"sum(if({predicted_positive}, negatives, 0)) AS fp"),
        expr(f"sum(if({predicted_positive}, 0, positives)) AS fn"),
        expr(f"sum(if({predicted_positive}, 0, negatives)) AS tn"),
        expr(f"{_AUC} AS auc"),
    )
    return totals_df.selectExpr(
        *by, "tp + fp + fn + tn AS scored", "tp", "fp", "fn", "tn", MACRO_F1, "auc"
    )


def rank_models(scorecards_df: DataFrame) -> DataFrame:
    """Add `model_rank` to a small set of scorecards, ordering by descending macro F1 and then by model name."""
    return scorecards_df.withColumn(
        "model_rank",
        row_number().over(Window.orderBy(desc_with_tolerance("macro_f1"), "model")),
    )


def compute_binned_auc(
    scored_df: DataFrame, num_thresholds: int = 200, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Estimate AUC and its error bound from evenly spaced thresholds, which avoids sorting the scores."""
    num_bins = num_thresholds - 1
    nearest_edge = f"rint(probability * {num_bins})"
    bin_index = f"{nearest_edge} - if(probability > {nearest_edge} / {num_bins}, 0, 1)"
    bins_df = _count_by_class(
        scored_df,
        by,
        expr(f"int(greatest(0, least({num_bins - 1}, {bin_index}))) AS bin"),
    )
    lower_bins_window = (
        Window.partitionBy(*by)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bins_df.withColumn(
            "below", zeroifnull(F.sum("negatives").over(lower_bins_window))
        )
        .groupBy(*by)
        .agg(
            expr("sum(positives + negatives) AS scored"),
            expr(
                f"{_pair_fraction_sql('positives * (below + negatives / 2)')} AS auc_estimate"
            ),
            expr(f"{_pair_fraction_sql('positives * (negatives / 2)')} AS error_bound"),
        )
    )
