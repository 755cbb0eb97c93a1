"""Classification metrics over a ``label`` and a ``probability`` column. Label 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("loss", "accuracy", "precision", "recall", "f1")
THRESHOLD = 0.5
MAX_LOSS = 100.0


def prediction(probability: str = "probability") -> Column:
    """1 if the probability is strictly above the threshold, else 0."""
    return (F.col(probability) > THRESHOLD).cast("int")


def is_valid_score() -> Column:
    """Whether the label is 0 or 1 and the probability lies from 0 to 1. Never null."""
    return F.coalesce(
        F.col("label").isin(0, 1) & F.col("probability").between(0, 1), F.lit(False)
    )


def log_loss() -> Column:
    """The cross-entropy of one valid score, at most ``MAX_LOSS``."""
    probability = F.col("probability")
    log_likelihood = F.when(F.col("label") == 1, F.log(probability)).otherwise(
        F.log1p(-probability)
    )
    # The logarithm of 0 is null, which least() skips.
    return F.least(0.0 - log_likelihood, F.lit(MAX_LOSS))


def metric_aggregates() -> list[Column]:
    """Aggregates of the valid scores that all metrics follow from: ``tp``, ``fp``, ``fn``, ``tn``, ``total_loss``."""
    valid = is_valid_score()
    positive = F.col("label") == 1
    called = F.col("probability") > THRESHOLD
    return [
        F.count_if(valid & positive & called).alias("tp"),
        F.count_if(valid & ~positive & called).alias("fp"),
        F.count_if(valid & positive & ~called).alias("fn"),
        F.count_if(valid & ~positive & ~called).alias("tn"),
        F.sum(F.when(valid, log_loss())).alias("total_loss"),
    ]


def metrics_from_counts() -> list[Column]:
    """The number of scores ``n``, accuracy, precision, recall and F1, from the four confusion counts."""
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    tn = F.col("tn")
    n = tp + fp + fn + tn
    return [
        n.alias("n"),
        _safe_divide(tp + tn, n).alias("accuracy"),
        _safe_divide(tp, tp + fp).alias("precision"),
        _safe_divide(tp, tp + fn).alias("recall"),
        _safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def metrics_from_aggregates() -> list[Column]:
    """``n`` and all five metrics, from the columns of :func:`tallies`."""
    n, *rates = metrics_from_counts()
    return [n, _safe_divide(F.col("total_loss"), n).alias("loss"), *rates]


def _safe_divide(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def sentiment_summary() -> list[Column]:
    """Aggregates of scored posts: ``n_scored``, ``n_positive`` and ``mean_probability``."""
    return [
        F.count("probability").alias("n_scored"),
        F.count_if(F.col("probability") > THRESHOLD).alias("n_positive"),
        F.avg("probability").alias("mean_probability"),
    ]
