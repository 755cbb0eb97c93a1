"""Data-parallel mini-batch training with periodic model averaging (local Adam; Stich, 2019).

Running a Spark job per 128-row batch would be dominated by overhead, so each job runs one *cycle*: every worker
(``TrainingSettings.workers``) starts from the same weights and runs Adam for about ``TrainingSettings.local_steps``
batches, and the results are averaged. Each epoch reshuffles the row blocks across as many cycles as needed. The
algorithm is the same at any scale: updates per epoch grow in proportion to the row count, and the result does not
depend on the cluster or on any size limit.

More workers make fewer sequential updates, but their average is less noisy and tolerates larger steps. With
``TrainingSettings.scale_rate``, the learning rate warms up to a multiple that scales linearly with the number of
workers (Goyal et al., 2017).

Workers write their results to the shared folder, and the next cycle's workers average them. Regardless of the row
count, the driver only receives the weights once per epoch, for checkpointing.

The first job of each epoch also evaluates the monitored splits with the previous epoch's weights.
"""

import hashlib
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from tonemill.cluster import TaskFiles
from tonemill.functions.metrics import METRICS
from tonemill.models.activations import sigmoid
from tonemill.models.classifier import Classifier
from tonemill.models.networks import Dropout, Network, no_dropout
from tonemill.operators.splits import BATCH_SIZE, SEED
from tonemill.training.adam import (
    NUM_STATE_SLOTS,
    SQUARE,
    VALUES,
    Adam,
    create_initial_state,
)
from tonemill.training.embedding_state import (
    ShardSums,
    ShardPass,
    create_embedding_state,
)
from tonemill.training.progress import Optimizer, TrainingCheckpoint, Saves
from tonemill.training.replicas import MAX_REPLICAS, Replicas, resolve_state
from tonemill.training.shards import Examples, Shard, Shards
from tonemill.training.sums import Totals
from tonemill.training.tallies import compute_metrics, compute_confusion_stats

HISTORY_SCHEMA = "split string, epoch int, updates bigint, n bigint, " + ", ".join(
    f"{name} double" for name in METRICS
)

# The worker count that learning rates are calibrated for, and the maximum scale factor for more workers. Scaling is
# capped because each worker still takes its local steps independently, and larger steps would destabilize it.
BASE_WORKERS = 4
MAX_LR_SCALE = 8

_FLUSH_TO_ZERO_THRESHOLD = 1e-10
_BATCHES_PER_STRETCH = 16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Attributes:
        l2: the L2 coefficient. This multiple of each trainable parameter, including biases, is added to its gradient.
        tune_embedding: whether to also fine-tune the word vectors of a convolutional classifier.
        seed: the random seed for batch assignment, batch order and dropout.
        workers: the number of parallel training tasks. An epoch makes one sequential update per batch of a single
            worker, so more workers finish it sooner but make less progress. One worker is plain sequential Adam.
        local_steps: the approximate maximum number of batches per worker between averages. Also bounds rows per task.
        scale_rate: whether to scale up the learning rate when there are more than ``BASE_WORKERS`` workers.
    """

    epochs: int = 10
    learning_rate: float = 1e-3
    l2: float = 1e-4
    dropout: float = 0.1
    batch_size: int = BATCH_SIZE
    tune_embedding: bool = False
    seed: int = SEED
    workers: int = BASE_WORKERS
    local_steps: int = 256
    scale_rate: bool = False

    def __post_init__(self):
        if (
            min(self.epochs, self.batch_size, self.workers, self.local_steps) < 1
            or self.learning_rate <= 0
        ):
            raise ValueError(
                "The epochs, batch size, workers, local steps and learning rate must be positive."
            )
        if self.l2 < 0 or not 0 <= self.dropout < 1:
            raise ValueError(
                "The L2 factor must not be negative, and dropout must be at least 0 and below 1."
            )

    @property
    def adam(self) -> Adam:
        """The optimizer. Its learning rate schedule depends only on these settings, not on the data."""
        lr_scale = (
            min(max(self.workers / BASE_WORKERS, 1), MAX_LR_SCALE)
            if self.scale_rate
            else 1
        )
        return Adam(self.learning_rate, self.l2, lr_scale)

    def layout(self, train_rows: int) -> tuple[int, int]:
        """Return the number of cycles per epoch and the average number of updates per worker in each cycle."""
        num_cycles = math.ceil(
            train_rows / (self.workers * self.local_steps * self.batch_size)
        )
        return num_cycles, math.ceil(
            train_rows / (max(num_cycles, 1) * self.workers * self.batch_size)
        )


class FitResult(NamedTuple):
    """The result of a training run.

    Attributes:
        history: one ``HISTORY_SCHEMA`` row per epoch, with mean batch metrics, each computed before the batch's update.
        course: learning curve rows in the same schema. Each monitored split is evaluated in full and without dropout,
            before training (epoch 0) and after every epoch.
        restored_epochs: the number of epochs restored from a checkpoint instead of being run.
    """

    classifier: Classifier
    optimizer: Optimizer
    history: list[tuple]
    course: list[tuple]
    restored_epochs: int


def fit(
    start: Classifier,
    examples: Examples,
    settings: TrainingSettings,
    checkpoint_dir: str,
    optimizer: Optimizer | None = None,
) -> FitResult:
    """Train from ``start`` for all epochs, without early stopping. ``optimizer`` is the state from a previous fit.

    Every epoch is checkpointed under ``checkpoint_dir``. A later call with the same initial model, examples and
    settings resumes from the latest checkpoint, even if it asks for more epochs. Any other call starts from scratch.
    """
    spark = examples.spark
    tune_embedding = settings.tune_embedding
    if tune_embedding and start.embedding is None:
        raise ValueError("Only a convolutional classifier has an embedding to tune.")
    optimizer = optimizer or Optimizer(
        create_initial_state(start.weights.astype(np.float32))
    )
    embedding = create_embedding_state(
        spark,
        start.embedding,
        tune_embedding,
        np.float32,
        optimizer.embedding,
        workers=settings.workers,
    )
    checkpoint = TrainingCheckpoint(0, optimizer.updates, optimizer.state, embedding)
    with Saves(
        spark,
        f"{checkpoint_dir}/{_compute_run_fingerprint(start, optimizer, examples, settings)}",
        tune_embedding,
    ) as checkpointer:
        checkpoint = checkpointer.latest(checkpoint, settings.epochs)
        restored_epochs, (num_cycles, _) = checkpoint.epoch, settings.layout(
            examples.train_rows
        )
        if restored_epochs < settings.epochs:
            examples.prepare(settings.seed, num_cycles, settings.workers)
        for epoch in range(checkpoint.epoch + 1, settings.epochs + 1):
            shards_by_cycle = examples.dealt(
                settings.seed, epoch, num_cycles, settings.workers
            )
            checkpoint = _run_epoch(
                start.network, examples, settings, checkpoint, shards_by_cycle
            )
            checkpointer.save(checkpoint)
            _log.info(
                "Epoch %d of %d: training loss %s",
                epoch,
                settings.epochs,
                checkpoint.history[-1][4],
            )

    learning_curve = [
        *checkpoint.course,
        *_evaluate_splits(start.network, examples, settings, checkpoint),
    ]
    trained = replace(start, weights=checkpoint.state[VALUES])
    optimizer = Optimizer(checkpoint.state, checkpoint.updates)
    if tune_embedding:
        optimizer = replace(optimizer, embedding=checkpoint.embedding.as_table())
        trained = replace(
            trained, embedding=start.embedding.with_vectors(optimizer.embedding)
        )
    checkpoint.embedding.release()
    return FitResult(
        trained, optimizer, list(checkpoint.history), learning_curve, restored_epochs
    )


def _compute_run_fingerprint(
    start: Classifier,
    optimizer: Optimizer,
    examples: Examples,
    settings: TrainingSettings,
) -> str:
    """Hash every input that affects the training trajectory, which excludes the number of epochs."""
    embedding_hash = (
        start.embedding
        and start.embedding.matrix.agg(
            F.bit_xor(F.xxhash64("token_id", "vector"))
        ).first()[0]
    )
    run_inputs = (
        start.network,
        replace(settings, epochs=1),
        examples.fingerprint,
        examples.watch,
        optimizer.updates,
        embedding_hash,
    )
    return hashlib.sha256(
        repr(run_inputs).encode() + optimizer.state.tobytes()
    ).hexdigest()[:16]


def _run_epoch(
    network: Network,
    examples: Examples,
    settings: TrainingSettings,
    before: TrainingCheckpoint,
    shards_by_cycle: Iterator[Shards],
) -> TrainingCheckpoint:
    epoch, (num_cycles, steps_per_cycle) = before.epoch + 1, settings.layout(
        examples.train_rows
    )
    state, embedding, updates = before.state, before.embedding, before.updates
    curve_rows = (
        [] if num_cycles else _evaluate_splits(network, examples, settings, before)
    )
    epoch_totals = {"rows": 0, "batches": 0, "batch_metrics": 0}

    def replace_state(
        old_state: np.ndarray | Replicas, new_state: np.ndarray | Replicas
    ) -> np.ndarray | Replicas:
        if isinstance(old_state, Replicas):
            embedding.when_settled(partial(old_state.files.remove, examples.spark))
        return new_state

    for cycle_index, shards in enumerate(shards_by_cycle):
        replica_files = (
            TaskFiles.fresh(examples.spark, "replicas")
            if settings.workers <= MAX_REPLICAS
            else None
        )
        cycle = _CycleContext(
            network, settings, state, updates, steps_per_cycle, replica_files
        )
        shard_pass = ShardPass(cycle.work, 2 * before.state.nbytes)
        if settings.tune_embedding:
            row_width = NUM_STATE_SLOTS * network.dimension + 1
            shard_pass = replace(
                shard_pass,
                update=cycle.merge_rows,
                row_width=row_width,
                slots=NUM_STATE_SLOTS,
                idle=cycle.decayed,
            )
        if cycle_index == 0:
            shards = shards.followed_by(examples.watched)
        totals, embedding = embedding.run(shards, shard_pass)
        if cycle_index == 0:
            curve_rows = _build_learning_curve_rows(examples, before, totals)
        if "rows" in totals:
            state = replace_state(state, cycle.outcome(totals))
            epoch_totals = {
                name: total + totals[name] for name, total in epoch_totals.items()
            }
        updates += steps_per_cycle
    state = replace_state(state, resolve_state(state))
    if epoch_totals["rows"] != examples.train_rows:
        raise OSError(
            f"The workers found {epoch_totals['rows']:.0f} of {examples.train_rows} rows in the shared folder."
        )
    metrics = (
        (epoch_totals["batch_metrics"] / epoch_totals["batches"]).tolist()
        if num_cycles
        else [None] * len(METRICS)
    )
    history_row = ("train", epoch, updates, int(epoch_totals["rows"]), *metrics)
    return TrainingCheckpoint(
        epoch,
        updates,
        state,
        embedding,
        (*before.history, history_row),
        (*before.course, *curve_rows),
    )


def _evaluate_splits(
    network: Network,
    examples: Examples,
    settings: TrainingSettings,
    checkpoint: TrainingCheckpoint,
) -> list[tuple]:
    shard_pass = ShardPass(
        _CycleContext(network, settings, checkpoint.state, checkpoint.updates, 0).work,
        checkpoint.state.nbytes,
    )
    totals = (
        checkpoint.embedding.run(examples.watched, shard_pass)[0]
        if examples.watched
        else {}
    )
    return _build_learning_curve_rows(examples, checkpoint, totals)


def _build_learning_curve_rows(
    examples: Examples, checkpoint: TrainingCheckpoint, totals: Totals
) -> list[tuple]:
    rows = []
    for split in examples.watch:
        confusion_stats = totals.get(f"tally of {split}", np.zeros(5))
        n = int(confusion_stats[:4].sum())
        metrics = (
            compute_metrics(confusion_stats).tolist() if n else [None] * len(METRICS)
        )
        rows.append((split, checkpoint.epoch, checkpoint.updates, n, *metrics))
    return rows


@dataclass(frozen=True, eq=False)
class _CycleContext:
    """The context broadcast to every task in a cycle.

    Attributes:
        updates: Adam's step count at the start of the cycle.
        steps: the number of steps the cycle adds to that count.
        results: where the workers write their weights. If None, the weights are returned in their totals.
    """

    network: Network
    settings: TrainingSettings
    state: np.ndarray | Replicas
    updates: int
    steps: int
    results: TaskFiles | None = None

    def outcome(self, totals: Totals) -> np.ndarray | Replicas:
        """Return the state after this cycle, given the workers' aggregated totals."""
        if self.results:
            return Replicas(self.results, totals["rows by worker"])
        return (totals["state"] / totals["rows"]).astype(self.state.dtype)

    def work(self, shard: Shard, embedding: np.ndarray) -> ShardSums:
        if shard.split is None:
            return self._train(shard, embedding)
        probabilities = self.network.probabilities(
            resolve_state(self.state)[VALUES], shard.inputs, embedding[VALUES]
        )
        return ShardSums(
            {
                f"tally of {shard.split}": compute_confusion_stats(
                    probabilities, shard.labels
                )
            }
        )

    def _train(self, shard: Shard, embedding: np.ndarray) -> ShardSums:
        """Train on the shard's batches and return the resulting state, weighted by the shard's row count."""
        settings = self.settings
        tune_embedding = self.settings.tune_embedding
        num_rows = len(shard.labels)
        adam = settings.adam
        rng = np.random.default_rng([settings.seed, self.updates, shard.number])
        dropout = _make_dropout(settings.dropout, rng)
        state = _copy_and_flush_to_zero(resolve_state(self.state))
        embedding_rows = (
            _copy_and_flush_to_zero(embedding) if tune_embedding else embedding
        )
        batch_stats = []
        for step, inputs, labels, active_rows in self._batches(
            shard, rng.permutation(num_rows), embedding_rows
        ):
            logits, backward = self.network.forward(
                state[VALUES], inputs, active_rows[VALUES], dropout
            )
            probabilities = sigmoid(logits.astype(np.float64))
            batch_stats.append(compute_confusion_stats(probabilities, labels))
            gradient = backward(
                ((probabilities - labels) / len(labels)).astype(state.dtype),
                tune_embedding,
            )
            adam.update(state, step, gradient.weights)
            if tune_embedding:
                adam.update_rows(active_rows, step, gradient.vectors, gradient.rows)

        # In double precision these products sum exactly, so the result does not depend on aggregation order.
        weight = np.float64(num_rows)
        totals = {
            "rows": weight,
            "batches": np.array(len(batch_stats)),
            "batch_metrics": compute_metrics(np.array(batch_stats)).sum(axis=0),
        }
        if self.results:
            self.results.write(str(shard.number), state.astype(np.float32).tobytes())
            totals["rows by worker"] = weight * (
                np.arange(settings.workers) == shard.number
            )
        else:
            totals["state"] = weight * state
        if not tune_embedding:
            return ShardSums(totals)
        return ShardSums(
            totals,
            np.hstack(
                [
                    *embedding_rows,
                    np.ones((embedding_rows.shape[1], 1), embedding_rows.dtype),
                ]
            ),
            weight,
        )

    def _batches(
        self, shard: Shard, order: np.ndarray, embedding: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each batch's step, inputs and labels, along with the embedding rows that the inputs index into.

        A chunk of consecutive batches uses only a few of a worker's embedding rows. When fine-tuning, the caller gets
        just those rows and updates them after each batch. The other rows get all their updates at the end of the
        chunk, while they are in the CPU cache.
        """
        batch_size = self.settings.batch_size
        tune_embedding = self.settings.tune_embedding
        steps = range(
            self.updates + 1, self.updates + 1 + math.ceil(len(order) / batch_size)
        )
        for chunk_start in range(0, len(steps), _BATCHES_PER_STRETCH):
            chunk_steps = steps[chunk_start : chunk_start + _BATCHES_PER_STRETCH]
            chunk_indices = order[
                chunk_start * batch_size : (chunk_start + len(chunk_steps)) * batch_size
            ]
            inputs = shard.inputs[chunk_indices]
            labels = shard.labels[chunk_indices]
            active_rows = embedding
            if tune_embedding:
                is_used = np.bincount(inputs.ravel(), minlength=embedding.shape[1]) > 0
                inputs = (np.cumsum(is_used) - 1).take(inputs)
                active_rows = embedding.compress(is_used, axis=1)
            for step, offset in zip(
                chunk_steps, range(0, len(chunk_indices), batch_size)
            ):
                yield step, inputs[offset : offset + batch_size], labels[
                    offset : offset + batch_size
                ], active_rows
            if tune_embedding:
                embedding[:, is_used] = active_rows
                self.settings.adam.decay(embedding, chunk_steps, ~is_used)

    def merge_rows(self, embedding: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Average each embedding row across the workers that used it. Unused rows only get the L2 penalty."""
        weights = sums[:, -1:]
        merged = np.stack(
            np.hsplit(sums[:, :-1] / np.maximum(weights, 1), NUM_STATE_SLOTS)
        ).astype(embedding.dtype)
        unused = np.flatnonzero(weights == 0)
        merged[:, unused] = self.decayed(embedding.take(unused, axis=1))
        return merged

    def decayed(self, embedding: np.ndarray) -> np.ndarray:
        """Return a copy of unused embedding rows with this cycle's L2 decay applied."""
        rows = _copy_and_flush_to_zero(embedding)
        first_step = self.updates + 1
        self.settings.adam.decay(rows, range(first_step, first_step + self.steps))
        return rows


def _copy_and_flush_to_zero(state: np.ndarray) -> np.ndarray:
    """Copy the state and zero out tiny values.

    Values updated only by the L2 penalty decay into subnormal numbers, which make arithmetic many times slower.
    """
    copy = state.copy()
    copy[:SQUARE] *= (np.abs(copy[:SQUARE]) > _FLUSH_TO_ZERO_THRESHOLD).any(axis=0)
    return copy


def _make_dropout(rate: float, rng: np.random.Generator) -> Dropout:
    if not rate:
        return no_dropout
    return lambda shape: (rng.random(shape, np.float32) >= rate) * np.float32(
        1 / (1 - rate)
    )
