"""Fine-tuned embedding state, stored in files between training cycles so each task averages only the rows it needs."""

from typing import NamedTuple

import numpy as np

from tonemill.cluster import TaskFiles
from tonemill.training.adam import NUM_STATE_SLOTS

_ROWS_PER_CHUNK = 64


class RowReplicas(NamedTuple):
    """Per-worker replicas of the embedding rows each worker used. All other rows are partitioned by id modulo ``parts``.

    The files are memory-mapped, so they must be in a mounted directory.

    Attributes:
        weights: the averaging weight of each non-empty worker, keyed by worker id.
    """

    files: TaskFiles
    parts: int
    dimension: int
    dtype: type
    weights: dict[int, float]

    def write_worker(
        self, worker_id: int, token_ids: np.ndarray, rows: np.ndarray
    ) -> None:
        """Write a worker's replica. Each row holds all of its state slots contiguously."""
        self._write(f"worker-{worker_id}", token_ids, rows)

    def write_part(
        self, partition_id: int, token_ids: np.ndarray, state: np.ndarray
    ) -> None:
        """Write the state of a partition's rows that are not in any worker's replica."""
        self._write(f"part-{partition_id}", token_ids, state.swapaxes(0, 1))

    def ids_of_part(self, partition_id: int) -> np.ndarray:
        """Return the sorted token ids of a partition, including those currently stored in worker replicas."""
        replica_ids = [
            self._read(f"worker-{worker_id}.ids", np.int64)
            for worker_id in self.weights
        ]
        matching_ids = [
            token_ids[token_ids % self.parts == partition_id]
            for token_ids in replica_ids
        ]
        return np.unique(
            np.concatenate(
                [self._read(f"part-{partition_id}.ids", np.int64), *matching_ids]
            )
        )

    def take(
        self, token_ids: np.ndarray, num_slots: int = NUM_STATE_SLOTS
    ) -> np.ndarray:
        """Return the first ``num_slots`` state slots of the given rows. The result is bit-identical in every process."""
        state = np.empty((num_slots, len(token_ids), self.dimension), self.dtype)
        state_by_row = state.swapaxes(0, 1)
        replicas = [
            self._find(f"worker-{worker_id}", token_ids) for worker_id in self.weights
        ]
        replica_counts = sum(
            (positions >= 0 for positions, _ in replicas), np.zeros(len(token_ids), int)
        )

        unused_indices = np.flatnonzero(replica_counts == 0)
        for partition_id in np.unique(
            partition_ids := token_ids[unused_indices] % self.parts
        ).tolist():
            indices = unused_indices[partition_ids == partition_id]
            positions, rows = self._find(f"part-{partition_id}", token_ids[indices])
            state_by_row[indices] = rows[positions, :num_slots]
        for positions, rows in replicas:
            indices = np.flatnonzero((replica_counts == 1) & (positions >= 0))
            state_by_row[indices] = rows[positions[indices], :num_slots]

        shared_indices = np.flatnonzero(replica_counts > 1)
        for start in range(0, len(shared_indices), _ROWS_PER_CHUNK):
            indices = shared_indices[start : start + _ROWS_PER_CHUNK]
            sums = np.zeros((len(indices), num_slots, self.dimension))
            total_weight = np.zeros((len(indices), 1, 1))
            for (positions, rows), weight in zip(replicas, self.weights.values()):
                matched = np.flatnonzero(positions[indices] >= 0)
                sums[matched] += (
                    np.float64(weight) * rows[positions[indices[matched]], :num_slots]
                )
                total_weight[matched] += weight
            state_by_row[indices] = sums / total_weight
        return state

    def _write(self, name: str, token_ids: np.ndarray, rows: np.ndarray) -> None:
        self.files.write(f"{name}.ids", token_ids.astype(np.int64).tobytes())
        self.files.write(
            f"{name}.rows", np.ascontiguousarray(rows, self.dtype).ravel().data
        )

    def _read(self, name: str, dtype: type) -> np.ndarray:
        with self.files.open(name) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    def _find(self, name: str, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's position in the rows stored under ``name`` (-1 if missing), along with those rows."""
        stored_ids = self._read(f"{name}.ids", np.int64)
        positions = stored_ids.searchsorted(token_ids)
        positions[np.append(stored_ids, -1)[positions] != token_ids] = -1
        return positions, self._read(f"{name}.rows", self.dtype).reshape(
            len(stored_ids), NUM_STATE_SLOTS, self.dimension
        )
