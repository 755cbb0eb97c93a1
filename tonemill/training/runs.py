"""Run training and write the resulting tables to the output directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import run_concurrently, create_local_df
from tonemill.functions.metrics import METRICS
from tonemill.models.classifier import Classifier
from tonemill.operators.evaluation import evaluate
from tonemill.sources.outputs import Table
from tonemill.training.minibatch import HISTORY_SCHEMA, TrainingSettings, fit
from tonemill.training.progress import Optimizer
from tonemill.training.shards import Examples


class Run(NamedTuple):
    """The result of a completed training run.

    Attributes:
        classifier: the model, reloaded from the output directory.
        history: per-epoch training metrics, averaged over batches, and validation metrics.
        course: learning curves from epoch 0 on, with the metrics of every monitored split and Adam's ``updates``.
        restored_epochs: the number of epochs restored from a checkpoint.
    """

    classifier: Classifier
    history: DataFrame
    course: DataFrame
    restored_epochs: int


def train_and_save(
    initial_model: Classifier,
    examples: Examples,
    settings: TrainingSettings,
    output_dir: str,
    optimizer: Optimizer | None = None,
    score_test_set: Callable[[Classifier], DataFrame] | None = None,
) -> Run:
    """Run mini-batch training and write ``model`` (including optimizer state) and ``history`` under ``output_dir``.

    Checkpoints are written to ``saves``, so a rerun skips completed epochs.

    Args:
        score_test_set: returns a classifier's scores on the test set. If given, the saved model's test metrics are
            appended to the history.
    """
    spark = examples.spark
    model_path = f"{output_dir}/model"
    fitted = fit(initial_model, examples, settings, f"{output_dir}/saves", optimizer)
    run_concurrently(
        spark,
        lambda: fitted.classifier.save(spark, model_path),
        lambda: fitted.optimizer.save(spark, model_path),
    )
    saved_model = Classifier.load(
        spark, model_path, initial_model.network.own_activation
    )
    history = fitted.history + [
        row for row in fitted.course if row[0] == "val" and row[1] > 0
    ]
    if score_test_set:
        n, *metrics = evaluate(score_test_set(saved_model), []).first()
        history.append(
            (
                "test",
                settings.epochs,
                None,
                n,
                *(metrics if n else [None] * len(METRICS)),
            )
        )
    num_params = initial_model.network.parameters
    if settings.tune_embedding:
        num_params += (
            initial_model.embedding.size + 2
        ) * initial_model.embedding.dimension
    history_df = create_local_df(spark, history, HISTORY_SCHEMA).coalesce(1)
    history_df = history_df.select(
        "split",
        "epoch",
        "n",
        F.lit(num_params).cast("bigint").alias("parameters"),
        *METRICS,
    )
    curves_df = create_local_df(spark, fitted.course, HISTORY_SCHEMA).coalesce(1)
    return Run(
        saved_model,
        Table(spark, f"{output_dir}/history").replace(history_df),
        curves_df,
        fitted.restored_epochs,
    )
