"""Queries that derive metrics, histories and comparisons from the score logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import evaluation
from tonemill.sources.inputs import read_input

_GROUP_KEYS = ("run_id", "epoch", "split")


def _read_deduplicated_scores(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Read and deduplicate the score log. Redelivered scores are exact duplicates, so ``distinct`` is sufficient."""
    score_log_df = read_input(spark, folder, "score_log")
    return score_log_df.select(
        "score_id", *_GROUP_KEYS, *columns, "label", "probability"
    ).distinct()


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count correct, incorrect and invalid predictions per run, epoch and split."""
    return evaluation.confusion(_read_deduplicated_scores(spark, folder), _GROUP_KEYS)


def dataset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 over all scores of each run, epoch and split."""
    return evaluation.evaluate(_read_deduplicated_scores(spark, folder), _GROUP_KEYS)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 for each mini-batch."""
    return evaluation.evaluate(
        _read_deduplicated_scores(spark, folder, "batch_id"), [*_GROUP_KEYS, "batch_id"]
    )


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted mean of the batch metrics per run, epoch and split."""
    return evaluation.mean_over_batches(
        _read_deduplicated_scores(spark, folder, "batch_id"), _GROUP_KEYS
    )


def learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's training and validation curves and final test metrics for plotting."""
    return evaluation.curves(training_history(spark, folder), ["run_id"])


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all runs by model size and final metrics, flagging the best values."""
    return evaluation.run_report(
        read_input(spark, folder, "train_runs"), training_history(spark, folder)
    )
