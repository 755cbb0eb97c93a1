"""Shared helpers for document classifiers: bounded training samples and regularized logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.tasks import select_id_and_text
from tonemill.models.activations import sigmoid

_MAX_NEWTON_STEPS = 25
_MAX_SWEEPS = 40
_TOLERANCE = 1e-5


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` labelled documents, sampled by ID hash.

    Labels other than 0 or 1, null IDs and IDs with conflicting labels are dropped. Duplicate IDs are reduced to one
    row with the lexicographically greatest text. Only the sampled texts are shuffled.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col("doc_id").cast("bigint"), F.col(label_col).alias("label")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    texts = select_id_and_text(docs)
    matched_labels = consistent_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("doc_id")
    return sample.agg(
        F.max("text").alias("text"), F.max("label").cast("int").alias("label")
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l1: float = 0.0,
    l2: float = 0.0,
    prior: np.ndarray | None = None,
    repeats: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the intercept and weights that minimize total log loss plus L1/L2 penalties on deviation from ``prior``.

    Newton steps are solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010). The intercept has no L1
    penalty. ``repeats`` holds the sample weights: the number of examples each row represents.
    """
    design = np.column_stack([np.ones(len(labels)), features]).astype(np.float64)
    prior = np.zeros(design.shape[1]) if prior is None else prior
    l1_penalties = np.append(0, np.full(design.shape[1] - 1, l1))

    def objective(delta: np.ndarray) -> float:
        logits = design @ (prior + delta)
        losses = repeats * (np.logaddexp(0, logits) - labels * logits)
        return losses.sum() + l1_penalties @ np.abs(delta) + l2 / 2 * delta @ delta

    delta = np.zeros_like(prior)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ (prior + delta))
        hessian = design.T * (repeats * probs * (1 - probs)) @ design + (
            l2 + 1e-9
        ) * np.eye(len(delta))
        gradient = design.T @ (repeats * (probs - labels)) + l2 * delta
        step = _coordinate_descent(hessian, gradient, delta, l1_penalties) - delta
        current_loss = objective(delta)
        while (
            objective(delta + step) > current_loss and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        delta = delta + step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return prior + delta


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, initial: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    coefs, gradient = initial.copy(), gradient.copy()
    for _ in range(_MAX_SWEEPS):
        max_update = 0.0
        for j, curvature in enumerate(hessian.diagonal().tolist()):
            rho = coefs[j] * curvature - gradient[j]
            update = (max(rho - l1[j], 0) + min(rho + l1[j], 0)) / curvature - coefs[j]
            if update:
                coefs[j] += update
                gradient += update * hessian[j]
                max_update = max(max_update, abs(update))
        if max_update <= _TOLERANCE:
            break
    return coefs
