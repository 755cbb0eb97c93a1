"""NumPy versions of the metrics in :mod:`tonemill.functions.metrics`, for scores that exist only in a training task."""

import numpy as np

from tonemill.functions.metrics import MAX_LOSS, THRESHOLD


def compute_confusion_stats(
    probabilities: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the confusion counts (TN, FP, FN, TP) and the total loss. Results can be summed across batches."""
    probabilities = probabilities.astype(np.float64)
    with np.errstate(divide="ignore"):
        losses = -np.where(labels == 1, np.log(probabilities), np.log1p(-probabilities))
    confusion_counts = np.bincount(
        2 * labels + (probabilities > THRESHOLD), minlength=4
    )
    return np.append(confusion_counts, np.minimum(losses, MAX_LOSS).sum())


def compute_metrics(confusion_stats: np.ndarray) -> np.ndarray:
    """Return loss, accuracy, precision, recall and F1 along the last axis. A metric with a zero denominator is 0."""
    tn, fp, fn, tp, total_loss = np.moveaxis(confusion_stats, -1, 0)
    n = tn + fp + fn + tp
    numerators = np.stack([total_loss, tp + tn, tp, tp, 2 * tp], axis=-1)
    denominators = np.stack([n, n, tp + fp, tp + fn, 2 * tp + fp + fn], axis=-1)
    return numerators / np.maximum(denominators, 1)
