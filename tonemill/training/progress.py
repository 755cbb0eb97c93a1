"""Checkpoint a training run after each epoch and resume it after an interruption."""

import io
import json
import logging
import re
import uuid
import zipfile
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import create_local_df
from tonemill.files import Folder
from tonemill.models.classifier import Classifier
from tonemill.sources.outputs import Table
from tonemill.training.adam import NUM_STATE_SLOTS, VALUES
from tonemill.training.embedding_state import EmbeddingState

_CHECKPOINT_FILE_PATTERN = re.compile(r"(?P<name>epoch-(?P<epoch>\d+)-\w+)\.npz")
_MAX_CHECKPOINTS = 2

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Optimizer:
    """The Adam state after a fit, which lets a later fit continue training on new data.

    Attributes:
        state: the dense weights and their moment estimates.
        updates: the step count.
        embedding: the ``token_id`` and ``state`` of every row of a fine-tuned embedding.
    """

    state: np.ndarray
    updates: int = 0
    embedding: DataFrame | None = None

    def save(self, spark: SparkSession, model_path: str) -> None:
        """Save the optimizer state in the directory of the corresponding saved model."""
        state_df = create_local_df(
            spark,
            [(self.updates, self.state.tobytes())],
            "updates bigint, dense binary",
        )
        if self.embedding is not None:
            state_df = state_df.unionByName(self.embedding, allowMissingColumns=True)
        Table(spark, f"{model_path}/optimizer").replace(state_df)

    @staticmethod
    def load(
        spark: SparkSession, model_path: str, classifier: Classifier
    ) -> "Optimizer":
        """Load the optimizer state that was saved with ``classifier``."""
        state_df = Table(spark, f"{model_path}/optimizer").read()
        updates, dense_bytes = (
            state_df.filter(F.col("updates").isNotNull())
            .select("updates", "dense")
            .first()
        )
        state = np.frombuffer(dense_bytes, np.float32).reshape(NUM_STATE_SLOTS, -1)
        if not np.array_equal(state[VALUES], classifier.weights):
            raise ValueError(
                f"The optimizer state in {model_path} is not that of the model there."
            )
        embedding_df = (
            state_df.filter(F.col("updates").isNull()).select("token_id", "state")
            if "state" in state_df.columns
            else None
        )
        return Optimizer(state, updates, embedding_df)


@dataclass(frozen=True, eq=False)
class TrainingCheckpoint:
    """The training state needed to run the next epoch.

    Attributes:
        epoch: the number of completed epochs.
        updates: Adam's step count.
        state: the dense weights and their optimizer state.
        history: one row of training batch metrics per completed epoch.
        course: learning curve rows, one per monitored split and epoch, from 0 up to but excluding the latest epoch.
    """

    epoch: int
    updates: int
    state: np.ndarray
    embedding: EmbeddingState
    history: tuple[tuple, ...] = ()
    course: tuple[tuple, ...] = ()


class Saves:
    """Manages the checkpoints of one run. Use it as a context manager, which waits for the last write on exit.

    A checkpoint is a single file, written atomically while the next epoch runs. If the embedding is trainable, the
    executors first write it alongside that file.

    Args:
        with_embedding: whether the embedding is trainable and therefore has to be checkpointed.
    """

    def __init__(self, spark: SparkSession, path: str, with_embedding: bool):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._with_embedding = with_embedding
        self._writer = ThreadPoolExecutor(1)
        self._writing: Future = self._writer.submit(lambda: None)
        self._own_saves: list[str] = []

    def __enter__(self) -> "Saves":
        return self

    def __exit__(self, *exc_info) -> None:
        self._writer.shutdown()
        self._writing.result()

    def latest(self, initial: TrainingCheckpoint, max_epoch: int) -> TrainingCheckpoint:
        """Return the latest readable checkpoint at or before ``max_epoch``, or ``initial`` if there is none."""
        for filename in reversed(self._folder.names()):
            match = _CHECKPOINT_FILE_PATTERN.fullmatch(filename)
            if match and int(match["epoch"]) <= max_epoch:
                try:
                    return self._load(
                        match["name"], int(match["epoch"]), initial.embedding
                    )
                except (zipfile.BadZipFile, EOFError, OSError, ValueError):
                    _log.warning(
                        "Ignoring the unreadable save %s", self._folder / filename
                    )
        return initial

    def save(self, checkpoint: TrainingCheckpoint) -> None:
        """Write a checkpoint asynchronously. Of those written by this instance, only the last two are retained."""
        name = f"epoch-{checkpoint.epoch:06d}-{uuid.uuid4().hex[:8]}"
        metadata = json.dumps(
            [checkpoint.updates, checkpoint.history, checkpoint.course]
        ).encode()
        self._writing.result()
        embedding_future = (
            checkpoint.embedding.write(self._folder / name, self._writer)
            if self._with_embedding
            else None
        )
        self._writing = self._writer.submit(
            self._write,
            name,
            {"state": checkpoint.state, "record": metadata},
            embedding_future,
        )

    def _write(self, name: str, arrays: dict, embedding_future: Future | None) -> None:
        if embedding_future:
            embedding_future.result()
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        self._folder.create(f"{name}.npz", buffer.getvalue())
        self._own_saves.append(name)
        if len(self._own_saves) > _MAX_CHECKPOINTS:
            oldest = self._own_saves.pop(0)
            self._folder.remove(f"{oldest}.npz")
            if embedding_future:
                self._folder.remove(oldest)

    def _load(
        self, name: str, epoch: int, embedding: EmbeddingState
    ) -> TrainingCheckpoint:
        arrays = dict(np.load(io.BytesIO(self._folder.read(f"{name}.npz"))))
        updates, *metric_tables = json.loads(arrays["record"].item())
        if self._with_embedding:
            embedding = embedding.read(self._folder / name)
        return TrainingCheckpoint(
            epoch,
            updates,
            arrays["state"],
            embedding,
            *(tuple(map(tuple, rows)) for rows in metric_tables),
        )
