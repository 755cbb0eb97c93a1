"""Per-worker replicas of the dense weights, passed between training cycles without going through the Spark driver."""

from typing import NamedTuple

import numpy as np

from tonemill.cluster import TaskFiles
from tonemill.training.adam import NUM_STATE_SLOTS

# Every worker reads every replica. Above this many workers, tree aggregation transfers fewer bytes.
MAX_REPLICAS = 32


class Replicas(NamedTuple):
    """Float32 weights and Adam moments, stored as one file per non-empty worker and named by worker id.

    Attributes:
        rows: the number of rows each worker processed.
    """

    files: TaskFiles
    rows: np.ndarray

    def mean(self) -> np.ndarray:
        """Return the average of the replicas, weighted by row count. The result is bit-identical in every process."""
        weighted_sum = 0
        for worker_id in np.flatnonzero(self.rows).tolist():
            with self.files.open(str(worker_id)) as file:
                weighted_sum += self.rows[worker_id] * np.frombuffer(
                    file.read(), np.float32
                ).reshape(NUM_STATE_SLOTS, -1)
        return (weighted_sum / self.rows.sum()).astype(np.float32)


def resolve_state(state: np.ndarray | Replicas) -> np.ndarray:
    """Return the state as an array, averaging the replicas if it is stored in files."""
    return state.mean() if isinstance(state, Replicas) else state
