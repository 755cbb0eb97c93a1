"""Metrics, learning curves and model comparisons for scored rows with ``label`` and ``probability`` columns."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.cluster import ship_package
from tonemill.functions.metrics import (
    METRICS,
    is_valid_score,
    metrics_from_counts,
    metrics_from_aggregates,
    metric_aggregates,
)
from tonemill.operators.ranking import last_per_key
from tonemill.operators.splits import SEED

_OUTCOMES = ("tp", "fp", "fn", "tn")


def confusion(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts per group, with the number of invalid scores in ``skipped``."""
    return (
        scores_df.groupBy(*group_cols)
        .agg(*metric_aggregates(), F.count_if(~is_valid_score()).alias("skipped"))
        .drop("total_loss")
    )


def evaluate(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, loss, accuracy, precision, recall and F1 over each group's valid scores. Supports streaming."""
    return (
        scores_df.where(is_valid_score())
        .groupBy(*group_cols)
        .agg(*metric_aggregates())
        .select(*group_cols, *metrics_from_aggregates())
    )


def mean_over_batches(
    scores_df: DataFrame, group_cols: Sequence[str], batch_col: str = "batch_id"
) -> DataFrame:
    """Average the per-batch metrics of each group, weighting all batches equally regardless of size."""
    mean_exprs = [F.avg(metric).alias(metric) for metric in METRICS]
    batch_metrics_df = evaluate(scores_df, [*group_cols, batch_col])
    return batch_metrics_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_batches"), F.sum("n").alias("n"), *mean_exprs
    )


def evaluate_at_thresholds(
    scores_df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute count-based metrics per group and ``threshold``, predicting positive above the threshold."""
    highest_exceeded = F.array_max(
        F.filter(
            F.lit(list(thresholds)), lambda threshold: threshold < F.col("probability")
        )
    )
    buckets_df = (
        scores_df.where(is_valid_score())
        .groupBy(*group_cols, "label", highest_exceeded.alias("highest_exceeded"))
        .count()
    )
    predicted = F.coalesce(
        F.col("highest_exceeded") >= F.col("threshold"), F.lit(False)
    )
    actual = F.col("label") == 1
    outcomes = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    count_exprs = [
        F.sum(F.col("count") * outcome.cast("int")).alias(name)
        for name, outcome in outcomes.items()
    ]
    counts_df = (
        buckets_df.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy(*group_cols, "threshold")
        .agg(*count_exprs)
    )
    return counts_df.select(*group_cols, "threshold", *metrics_from_counts())


def calibration(
    scores_df: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate for equal-width probability bins."""
    bin_no = F.least(
        F.floor(F.col("probability") * bins).cast("int"), F.lit(bins - 1)
    ).alias("bin_no")
    grouped = scores_df.where(is_valid_score()).groupBy(*group_cols, bin_no)
    return grouped.agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_share"),
    )


def unpivot_metrics(
    results_df: DataFrame, keep_cols: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot metric columns into rows of ``metric`` and ``value``."""
    return results_df.unpivot(list(keep_cols), list(metrics), "metric", "value")


def curves(history_df: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Return training and validation values per run, metric and epoch, along with the latest test value."""

    def split_value(split: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col("value"))).alias(
            f"{split}_value"
        )

    grouped = unpivot_metrics(history_df, [*run_cols, "epoch", "split"]).groupBy(
        *run_cols, "metric", "epoch"
    )
    test_epoch = F.when(F.col("test_value").isNotNull(), F.col("epoch"))
    return (
        grouped.agg(split_value("train"), split_value("val"), split_value("test"))
        .withColumn(
            "test_value",
            F.max_by("test_value", test_epoch).over(
                Window.partitionBy(*run_cols, "metric")
            ),
        )
        .where(F.col("train_value").isNotNull() | F.col("val_value").isNotNull())
    )


def with_best_flag(results_df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``is_best`` to a table with one row per model, ``split`` and ``metric``.

    The best ``value`` is the lowest for loss and the highest for other metrics. All ties are flagged, after rounding
    to ``decimals`` places if given.
    """
    value = F.col("value") if decimals is None else F.round("value", decimals)
    signed_value = F.when(F.col("metric") == "loss", -value).otherwise(value)
    is_best = signed_value == F.max(signed_value).over(
        Window.partitionBy("split", "metric")
    )
    return results_df.withColumn("is_best", F.coalesce(is_best, F.lit(False)))


def run_report(runs_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Report each run's parameter count and latest val and test metrics, flagging the best. Missing values are null."""
    latest_df = last_per_key(history_df, ["run_id", "split"], "epoch")
    splits = F.explode(F.lit(["val", "test"])).alias("split")
    run_splits_df = runs_df.select(
        "run_id", splits, "model_kind", _trainable_parameters().alias("parameters")
    )
    results_df = unpivot_metrics(
        run_splits_df.join(latest_df, ["run_id", "split"], "left"),
        run_splits_df.columns,
    )
    return with_best_flag(
        results_df.select(
            "run_id", "split", "metric", "model_kind", "parameters", "value"
        ),
        9,
    )


def _trainable_parameters() -> Column:
    """Derive the trainable parameter count from a run's settings, or null if a required setting is missing."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    dimension = F.col("embed_size").cast("bigint")
    input_sizes = F.concat(F.array(dimension), "layer_sizes")
    output_sizes = F.array_append("layer_sizes", 1)
    perceptron_params = array_sum(
        F.zip_with(
            input_sizes, output_sizes, lambda fan_in, fan_out: (fan_in + 1) * fan_out
        )
    )
    filter_params = array_sum(
        F.transform(
            "filter_sizes", lambda width: F.col("num_filters") * (width * dimension + 2)
        )
    )
    embedding_params = F.when(
        F.col("finetune_emb"), F.col("vocab_size") * dimension
    ).otherwise(0)
    return F.when(
        (F.col("model_kind") == "mlp") & (F.array_size("layer_sizes") > 0),
        perceptron_params,
    ).when(
        (F.col("model_kind") == "cnn") & (F.array_size("filter_sizes") > 0),
        filter_params + 1 + embedding_params,
    )


def bootstrap_intervals(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = ("accuracy", "f1"),
    confidence: float = 0.95,
    resamples: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each count-based metric's ``value`` per group, with a percentile bootstrap interval (``low``, ``high``).

    These metrics depend only on the four confusion counts, which follow a multinomial distribution when n rows are
    sampled with replacement. The scores are therefore scanned once, and the cost of resampling is independent of n.
    """
    ship_package(scores_df.sparkSession)

    def resample(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        observed = counts_pdf.loc[0, list(_OUTCOMES)].to_numpy(np.int64)
        resampled = np.random.default_rng(seed).multinomial(
            observed.sum(), observed / observed.sum(), resamples
        )
        samples_pdf = counts_pdf.loc[[0] * (resamples + 1)].assign(
            drawn=np.arange(resamples + 1) > 0
        )
        samples_pdf[list(_OUTCOMES)] = np.vstack([observed, resampled])
        return samples_pdf

    counts_df = (
        scores_df.where(is_valid_score())
        .groupBy(*group_cols)
        .agg(*metric_aggregates())
        .withColumn("drawn", F.lit(False))
    )
    samples_df = (
        counts_df.groupBy(*group_cols)
        .applyInPandas(resample, counts_df.schema)
        .select(*group_cols, "drawn", *metrics_from_counts())
    )
    resampled_value = F.when(F.col("drawn"), F.col("value"))
    tail_prob = (1 - confidence) / 2
    return (
        unpivot_metrics(samples_df, [*group_cols, "drawn", "n"], metrics)
        .groupBy(*group_cols, "metric", "n")
        .agg(
            F.max(F.when(~F.col("drawn"), F.col("value"))).alias("value"),
            F.percentile(resampled_value, tail_prob).alias("low"),
            F.percentile(resampled_value, 1 - tail_prob).alias("high"),
        )
    )
