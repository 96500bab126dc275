"""Reports on past neural network hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators.trials import (
    encode_architectures,
    score_heatmap,
    summarize_searches,
)
from wearwatch.sources import files
from wearwatch.sources.releases import publish
from wearwatch.sources.trials import TRIAL_FILES, read_trials, write_trials


def tuning_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each search's hyperparameter ranges and the configuration with the best validation AUC."""
    return summarize_searches(read_trials(spark, source))


def trial_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Tabulate each search's cross-validation score by architecture and learning rate, at the best trial's dropout."""
    return score_heatmap(read_trials(spark, source))


def trial_layer_codes(spark: SparkSession, source: str) -> DataFrame:
    """Ordinal-encode each search's architectures in order of first use, so trials can be plotted on numeric axes."""
    return encode_architectures(read_trials(spark, source))


def trials_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated trials as CSV with a header and read them back. The round trip is lossless."""
    trials_df = read_trials(spark, source).dropDuplicates(["trial_id"])
    with publish(spark, output) as release:
        csv_dir = files.join(release.path, TRIAL_FILES)
        write_trials(trials_df, csv_dir)
    return read_trials(spark, csv_dir)
