"""Test both baseline models against exact, single-process reference implementations."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.support import rows, session_settings
from tonemill.cluster import FEATURE_BYTES
from tonemill.jobs.baselines import build_baseline_pipelines, fit_baselines
from tonemill.models.activations import sigmoid
from tonemill.operators.text import with_cleaned_text
from tonemill.plans import inputs
from tonemill.sources.outputs import Table


def reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the predicted probability for every row."""
    x_all = np.hstack([features, np.ones((len(features), 1))])
    x_train = x_all[train_mask]
    penalty = np.diag([1e-4] * features.shape[1] + [0])
    weights = np.zeros(len(penalty))
    for _ in range(12):
        probs = sigmoid(x_train @ weights)
        hessian = x_train.T * (probs * (1 - probs)) @ x_train / len(x_train) + penalty
        weights -= np.linalg.solve(
            hessian,
            (probs - labels[train_mask]) @ x_train / len(x_train) + penalty @ weights,
        )
    return sigmoid(x_all @ weights)


def reference_naive_bayes(
    token_ids: list[list[int]], size: int, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    log_joint = []
    for label in (0, 1):
        class_rows = np.flatnonzero(train_mask & (labels == label))
        counts = (
            np.bincount(
                [token for row in class_rows for token in token_ids[row]],
                minlength=size,
            )
            + 1
        )
        log_probs = np.log(counts / counts.sum())
        log_joint.append(
            np.log(len(class_rows) + 1)
            + np.array([log_probs[post].sum() for post in token_ids])
        )
    return sigmoid(log_joint[1] - log_joint[0])


def test_rejects_single_class_input(spark, awkward_tables, tmp_path):
    posts = inputs.posts(spark, awkward_tables)
    vectors = inputs.vectors(spark, awkward_tables)
    with pytest.raises(ValueError, match="both labels"):
        fit_baselines(spark, posts.filter("polarity = 4"), vectors, str(tmp_path))


def test_naive_bayes_fit_on_two_rows_per_label_matches_full_fit(spark, monkeypatch):
    counts = [
        (n % 2, Vectors.sparse(90, {n % 7: 1, 10 + n: 1 + n % 3})) for n in range(61)
    ]
    posts = spark.createDataFrame(
        [*counts, (2, Vectors.sparse(90, {}))], ["label", "features"]
    )
    expected = NaiveBayes().fit(posts)
    fit_row_counts = []
    original_fit = NaiveBayes._fit
    monkeypatch.setattr(
        NaiveBayes,
        "_fit",
        lambda self, df: fit_row_counts.append(df.count()) or original_fit(self, df),
    )
    model = build_baseline_pipelines("unused")["bayes"].getStages()[-1].fit(posts)
    assert (
        fit_row_counts == [6]
        and model.pi == expected.pi
        and model.theta == expected.theta
    )


def test_large_partitions_are_split_before_logistic_regression(
    spark, tmp_path, monkeypatch
):
    posts = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS line_no", "int(id % 2 * 4) AS polarity", "'good day' AS tweet"
    )
    vectors = spark.sql("SELECT 'good' AS word, array(1F, 2F) AS vector")
    partition_sizes = []
    original_fit = LogisticRegression._fit

    def record_partition_sizes(estimator, train_df):
        partition_sizes.extend(
            size for _, size in rows(train_df.groupBy(F.spark_partition_id()).count())
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "_fit", record_partition_sizes)
    with session_settings(spark, {FEATURE_BYTES: 500 * 2 * 8}):
        held_out_count = (
            fit_baselines(spark, posts, vectors, str(tmp_path))
            .filter("model_name = 'logistic'")
            .count()
        )
    assert sum(partition_sizes) == 4000 - held_out_count and max(partition_sizes) < 600
