"""Storage backends for the embedding during training, and how each one runs a pass over the shards.

The dense weights have a fixed size, but the embedding grows with the vocabulary. A small frozen embedding is broadcast
once. A larger one is written once to the shared folder, bypassing the driver, and each shard reads the rows it needs.
A trainable embedding is partitioned by token id and cached on the executors. A shard requests the rows it needs from
each partition and sends back its results, and each partition is updated on its own executor. Unused rows are never
shuffled, and no row is collected to the driver. For a pass over many shards, the partitions instead write their
vectors to the shared folder once, and each shard reads the ones it needs.

The partitions are held in an RDD because a DataFrame loses its partitioning after a Python step or a checkpoint, and
would be fully shuffled for every join.

This exchange takes four stages, which is expensive when a few mini-batch workers run hundreds of short cycles. If the
shared folder is mounted, the workers write their rows there instead, as they do with their dense weights. A cycle is
then a single stage with no shuffle, in which extra tasks update the rows that no worker uses.

The embedding state is an array of shape (slots, rows, dimension). A frozen embedding has one slot. A trainable one has
the Adam state slots and, optionally, a final slot with the initial vectors.
"""

import io
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Executor, Future, wait
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.arrays import to_arrow, to_numpy
from tonemill.cluster import (
    TaskFiles,
    is_shared_folder_mounted,
    materialize,
    get_shared_folder,
)
from tonemill.files import Folder
from tonemill.operators.embedding import Embedding
from tonemill.training.adam import NUM_STATE_SLOTS, VALUES
from tonemill.training.replicas import MAX_REPLICAS
from tonemill.training.row_replicas import RowReplicas
from tonemill.training.shards import Shard, Shards
from tonemill.training.sums import Totals, sum_totals, tree_aggregate
from tonemill.training.vector_files import VectorFiles, should_store_in_files

# Keyed by (destination, sender), each of which is a partition or shard index.
Message = tuple[tuple[int, int], Any]

_SERIALIZED_STATE_SCHEMA = "token_ids binary, state binary"
_IDS_PER_PART = 1024
_PART_BYTES = 32 * 1024 * 1024
_UPDATES_BETWEEN_CHECKPOINTS = 10
# Above this many shards, the shuffle data of a pass tends to be larger than the partitions themselves.
_MANY_SHARDS_THRESHOLD = 16
# How many consecutive shards send their totals to one reducer, and the most reducers that report to the driver.
_SHARDS_PER_REDUCER = 64
_NUM_REDUCERS = 16


class ShardSums(NamedTuple):
    """The result of one shard: its totals and, for a trainable embedding, one row for each of its ``token_ids``.

    Rows are shuffled in their original precision and are only multiplied by ``weight`` during aggregation.
    """

    totals: Totals
    rows: np.ndarray | None = None
    weight: float = 1


@dataclass(frozen=True)
class ShardPass:
    """One pass over all shards.

    Attributes:
        work: computes a shard's sums from the shard and the state of the embedding rows it uses.
        totals_bytes: the size of those sums, excluding the rows.
        update: computes the next state of embedding rows from their current state and aggregated sums, which are zero
            for rows that no shard uses. If None, the embedding is left unchanged.
        row_width: the length of one row of sums.
        slots: the number of state slots a worker shard needs. An evaluation shard only gets the first, the vectors.
        idle: computes the next state of unused rows when ``update`` averages all other rows across workers. Each row
            of a worker's sums then starts with that worker's copy of the row state, with all slots concatenated.
    """

    work: Callable[[Shard, np.ndarray], ShardSums]
    totals_bytes: int
    update: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    row_width: int = 0
    slots: int = 1
    idle: Callable[[np.ndarray], np.ndarray] | None = None


class EmbeddingState(ABC):
    """A snapshot of an embedding during training."""

    @abstractmethod
    def run(self, shards: Shards, sweep: ShardPass) -> tuple[Totals, "EmbeddingState"]:
        """Run a pass and return the aggregated totals and the next state. A new state invalidates this one."""

    def when_settled(self, cleanup: Callable[[], None]) -> None:
        """Call ``cleanup`` once none of the passes run so far can need recomputing."""
        cleanup()

    @abstractmethod
    def release(self) -> None:
        """Release the cluster resources held by this state."""


def create_embedding_state(
    spark: SparkSession,
    embedding: Embedding | None,
    tuned: bool,
    dtype: type,
    earlier: DataFrame | None = None,
    with_start: bool = False,
    workers: int = 0,
) -> EmbeddingState:
    """Create the initial state of an embedding. A trainable embedding always gets a :class:`TunedState`.

    Args:
        earlier: the embedding state from a previous fit, as a DataFrame.
        with_start: whether a trainable embedding keeps its initial vectors in an extra slot.
        workers: the number of mini-batch workers, if every update is an average across them.
    """
    if embedding is None:
        return BroadcastState(spark, np.empty((1, 0, 0), dtype))
    num_slots = NUM_STATE_SLOTS + with_start if tuned else 1
    moments = F.array_repeat(F.lit(0.0), 2 * embedding.dimension)
    state_col = (
        F.concat("vector", moments, *["vector"] * with_start)
        if tuned
        else F.col("vector")
    )
    sql_type = "array<float>" if dtype == np.float32 else "array<double>"
    num_rows = embedding.size + 2
    initial_df = embedding.matrix.select(
        "token_id", state_col.cast(sql_type).alias("state")
    )
    size_bytes = num_slots * num_rows * embedding.dimension * np.dtype(dtype).itemsize
    if not tuned and not should_store_in_files(spark, size_bytes):
        return BroadcastState(
            spark,
            _extract_state(
                initial_df.toArrow().sort_by("token_id"), embedding.dimension
            ),
        )
    if not tuned:
        return BroadcastState(
            spark,
            VectorFiles.of(embedding.matrix, num_rows, embedding.dimension, dtype),
        )
    state_df = initial_df if earlier is None else earlier
    is_replicated = 0 < workers <= MAX_REPLICAS and is_shared_folder_mounted(spark)
    spare_cores = max(
        spark.sparkContext.defaultParallelism - (workers if is_replicated else 0), 1
    )
    min_partitions = min(spare_cores, math.ceil(num_rows / _IDS_PER_PART))
    layout = _PartitionLayout(
        max(min_partitions, math.ceil(size_bytes / _PART_BYTES)),
        sql_type,
        embedding.dimension,
        dtype,
    )
    serialized_df = state_df.mapInArrow(
        partial(_serialize_rows, embedding.dimension), _SERIALIZED_STATE_SCHEMA
    )
    return (ReplicatedState if is_replicated else PartitionedState).dealt(
        serialized_df, layout
    )


class BroadcastState(EmbeddingState):
    """A frozen embedding. Broadcasts the vectors if they fit the size limit, otherwise just their file location."""

    def __init__(self, spark: SparkSession, state: np.ndarray | VectorFiles):
        self._spark = spark
        self._files = state.files if isinstance(state, VectorFiles) else None
        self._shared = spark.sparkContext.broadcast(state)

    def run(self, shards, sweep):
        broadcast_pass = self._spark.sparkContext.broadcast(sweep)
        shard_ids_df = self._spark.range(0, len(shards), 1, len(shards))
        map_fn = partial(_process_shards, shards, broadcast_pass, self._shared)
        totals = tree_aggregate(shard_ids_df, len(shards), map_fn, sweep.totals_bytes)
        broadcast_pass.destroy()
        return totals, self

    def release(self):
        self._shared.destroy()
        if self._files:
            self._files.remove(self._spark)


def _process_shards(
    shards: Shards,
    sweep: Broadcast,
    state: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Totals]:
    for shard in filter(
        None,
        (
            shards.read(shard_id)
            for batch in batches
            for shard_id in batch["id"].to_pylist()
        ),
    ):
        full_state = state.value
        token_ids = shard.token_ids
        shard_state = (
            full_state.take(token_ids)[None]
            if isinstance(full_state, VectorFiles)
            else full_state.take(token_ids, axis=1)
        )
        yield sweep.value.work(shard, shard_state).totals


class _PartitionLayout(NamedTuple):
    """The partition count and the SQL type of a row's state. A row belongs to partition ``token_id % parts``."""

    parts: int
    kind: str
    dimension: int
    dtype: type


class _RowState(NamedTuple):
    """The state of a set of rows. A full partition is sorted by token id and holds the ``totals`` of the last pass."""

    token_ids: np.ndarray
    state: np.ndarray
    totals: Totals | None = None


class TunedState(EmbeddingState):
    """A trainable embedding, which has to be checkpointed. All subclasses share the same storage format."""

    def __init__(self, spark: SparkSession, layout: _PartitionLayout):
        self._spark, self._layout = spark, layout
        self._readers: list[Future] = []

    @classmethod
    @abstractmethod
    def dealt(cls, packed: DataFrame, layout: _PartitionLayout) -> "TunedState":
        """Create a state by partitioning serialized rows. This is the only full shuffle of the embedding."""

    def as_table(self) -> DataFrame:
        """Return each row's ``token_id`` and ``state`` (slots concatenated). The result stays valid after release."""
        return materialize(
            self._packed().mapInArrow(
                _deserialize_rows, f"token_id bigint, state {self._layout.kind}"
            )
        )

    def write(self, path: str, writer: Executor) -> Future:
        """Write the partitions asynchronously from the executors. The state is not released until that finishes."""
        self._readers.append(
            writer.submit(
                lambda: self._packed().write.parquet(path, compression="none")
            )
        )
        return self._readers[-1]

    def read(self, path: str) -> "TunedState":
        """Load a state saved by :meth:`write` for the same embedding, possibly on a cluster of a different size.

        Releases the current state.
        """
        restored = self.dealt(
            self._spark.read.schema(_SERIALIZED_STATE_SCHEMA).parquet(path),
            self._layout,
        )
        self.release()
        return restored

    @abstractmethod
    def _packed(self) -> DataFrame:
        """Return all rows, serialized in chunks no larger than one partition."""


class ReplicatedState(TunedState):
    """An embedding of any size, trained by a few workers. Stored in the shared folder, it survives executor loss."""

    def __init__(
        self, spark: SparkSession, rows: RowReplicas, layout: _PartitionLayout
    ):
        super().__init__(spark, layout)
        self._rows = rows

    @classmethod
    def dealt(cls, packed, layout):
        spark = packed.sparkSession
        state_rdd = _partition_state(packed, layout.parts)
        replicas = RowReplicas(
            TaskFiles.fresh(spark, "rows"),
            layout.parts,
            layout.dimension,
            layout.dtype,
            {},
        )
        state_rdd.foreach(
            lambda partition: replicas.write_part(
                partition.token_ids[0] % replicas.parts,
                partition.token_ids,
                partition.state,
            )
        )
        state_rdd.cleanShuffleDependencies()
        return cls(spark, replicas, layout)

    def run(self, shards, sweep):
        sc = self._spark.sparkContext
        next_replicas = self._rows._replace(files=TaskFiles.fresh(self._spark, "rows"))
        task = _ReplicatedPass(shards, sc.broadcast(sweep), self._rows, next_replicas)
        num_tasks = len(shards) + (self._layout.parts if sweep.update else 0)
        results = (
            sc.parallelize(range(num_tasks), num_tasks).flatMap(task.run).collect()
        )
        task.sweep.destroy()
        totals = sum_totals(sums.totals for _, sums in results)
        if sweep.update is None:
            return totals, self
        self.release()
        weights = {
            shard_id: sums.weight
            for shard_id, sums in results
            if shard_id in shards.of_workers
        }
        return totals, ReplicatedState(
            self._spark, next_replicas._replace(weights=weights), self._layout
        )

    def release(self):
        if self._readers:
            self._readers.pop().add_done_callback(lambda _: self.release())
        else:
            self._rows.files.remove(self._spark)

    def _packed(self):
        partition_ids_df = self._spark.range(
            0, self._layout.parts, 1, self._layout.parts
        )
        return partition_ids_df.mapInArrow(
            partial(_serialize_partitions, self._rows), _SERIALIZED_STATE_SCHEMA
        )


@dataclass(frozen=True)
class _ReplicatedPass:
    """The tasks of a pass over a replicated embedding: one per shard, followed by one per partition."""

    shards: Shards
    sweep: Broadcast
    before: RowReplicas
    after: RowReplicas

    def run(self, number: int) -> Iterator[tuple[int, ShardSums]]:
        if number >= len(self.shards):
            self._update_idle_rows(number - len(self.shards))
        elif shard := self.shards.read(number):
            shard_pass = self.sweep.value
            sums = shard_pass.work(
                shard,
                self.before.take(
                    shard.token_ids, 1 if shard.split else shard_pass.slots
                ),
            )
            if sums.rows is not None:
                self.after.write_worker(
                    number,
                    shard.token_ids,
                    sums.rows[:, : NUM_STATE_SLOTS * self.after.dimension],
                )
            yield number, sums._replace(rows=None)

    def _update_idle_rows(self, partition_id: int) -> None:
        token_ids = self.before.ids_of_part(partition_id)
        for shard in filter(None, map(self.shards.read, self.shards.of_workers)):
            token_ids = np.setdiff1d(token_ids, shard.token_ids, assume_unique=True)
        self.after.write_part(
            partition_id, token_ids, self.sweep.value.idle(self.before.take(token_ids))
        )


class PartitionedState(TunedState):
    """An embedding of any size, held in an RDD with one record per partition and cached on the executors.

    A lost partition is recomputed from the messages it received. Every few updates, all partitions are checkpointed to
    the shared folder, which bounds recomputation and frees the shuffle files. A gradient pass over many shards is
    checkpointed immediately, so the disks never hold the shuffle files of two such passes.

    Args:
        lineage: a cleanup callback for each resource needed to recompute the partitions.
        updates: the number of updates since the initial partitioning or the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        parts: RDD,
        layout: _PartitionLayout,
        lineage: list[Callable],
        updates: int = 0,
    ):
        super().__init__(spark, layout)
        self._parts = parts
        self._lineage = lineage
        self._updates = updates

    @classmethod
    def dealt(cls, packed, layout):
        get_shared_folder(packed.sparkSession)
        state_rdd = _partition_state(packed, layout.parts)
        return cls(
            packed.sparkSession,
            state_rdd.persist(StorageLevel.MEMORY_AND_DISK),
            layout,
            [],
        )

    def run(self, shards, sweep):
        sc = self._spark.sparkContext
        num_partitions = self._layout.parts
        task = _PartitionedPass(shards, sc.broadcast(sweep), num_partitions)
        use_vector_files = sweep.slots == 1 and len(shards) > _MANY_SHARDS_THRESHOLD
        shard_ids = sc.parallelize(range(len(shards)), len(shards))
        cleanups = []
        if use_vector_files:
            vector_files = VectorFiles.fresh(
                self._spark, num_partitions, self._layout.dimension, self._layout.dtype
            )
            cleanups.append(partial(vector_files.files.remove, self._spark))
            self._parts.foreach(
                lambda partition: vector_files.write_part(
                    partition.token_ids, partition.state[VALUES]
                )
            )
            sums = shard_ids.flatMap(partial(task.work_on_files, vector_files))
        else:
            requests = shard_ids.flatMap(task.request).partitionBy(
                num_partitions, _get_target_partition
            )
            # These unions are co-partitioned, so each task reads its partition locally, followed by its messages.
            responses = self._parts.union(requests).mapPartitions(task.supply)
            sums = responses.partitionBy(
                len(shards), _get_target_partition
            ).mapPartitionsWithIndex(task.work)
        if sweep.update is None:
            num_reducers = (
                task.collector(
                    min(
                        len(shards),
                        _SHARDS_PER_REDUCER * min(num_partitions, _NUM_REDUCERS),
                    )
                    - 1
                )
                + 1
            )
            sums_by_reducer = sums.repartitionAndSortWithinPartitions(
                num_reducers, _get_target_partition
            )
            totals = sum_totals(sums_by_reducer.mapPartitions(_reduce_totals).collect())
            _release_resources([*cleanups, task.sweep.destroy])
            return totals, self

        sums_by_partition = sums.repartitionAndSortWithinPartitions(
            num_partitions, _get_target_partition
        )
        updated_rdd = self._parts.union(sums_by_partition).mapPartitions(
            task.update, preservesPartitioning=True
        )
        updated_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        updates_since_checkpoint = (
            0
            if use_vector_files
            else (self._updates + 1) % _UPDATES_BETWEEN_CHECKPOINTS
        )
        if not updates_since_checkpoint:
            updated_rdd.checkpoint()
        totals = sum_totals(
            updated_rdd.map(lambda partition: partition.totals).filter(bool).collect()
        )
        if updates_since_checkpoint:
            self._uncache()
            lineage = self._lineage
        else:
            sums_by_partition.cleanShuffleDependencies(blocking=True)
            self.release()
            _release_resources(cleanups)
            checkpoint_dir, _, checkpoint_name = (
                updated_rdd.getCheckpointFile().rpartition("/")
            )
            lineage = [
                partial(Folder(self._spark, checkpoint_dir).remove, checkpoint_name)
            ]
        return totals, PartitionedState(
            self._spark,
            updated_rdd,
            self._layout,
            [*lineage, task.sweep.destroy],
            updates_since_checkpoint,
        )

    def total(
        self, stats_fn: Callable[[np.ndarray, np.ndarray], list[float]]
    ) -> list[float]:
        """Apply ``stats_fn`` to each partition's token ids and state, and sum the results element-wise."""
        return (
            self._parts.map(
                lambda partition: np.array(
                    stats_fn(partition.token_ids, partition.state)
                )
            )
            .sum()
            .tolist()
        )

    def when_settled(self, cleanup):
        self._lineage.append(cleanup)

    def release(self):
        self._uncache()
        self._parts.cleanShuffleDependencies()
        _release_resources(self._lineage)

    def _uncache(self) -> None:
        wait(self._readers)
        self._parts.unpersist()

    def _packed(self):
        return self._spark.createDataFrame(
            self._parts.map(lambda partition: list(map(_to_bytes, partition[:2]))),
            _SERIALIZED_STATE_SCHEMA,
        )


@dataclass(frozen=True)
class _PartitionedPass:
    """The four stages of a pass over a partitioned embedding, alternating between shards and partitions."""

    shards: Shards
    sweep: Broadcast
    parts: int

    def collector(self, shard_id: int) -> int:
        """Return the index of the partition that reduces this shard's totals."""
        return shard_id // _SHARDS_PER_REDUCER % min(self.parts, _NUM_REDUCERS)

    def request(self, number: int) -> Iterator[Message]:
        """Request a shard's rows. Each is requested only once, so even the padding token is not a hot key."""
        if shard := self.shards.read(number):
            for partition_id, indices in _group_by_partition(
                shard.token_ids, self.parts
            ):
                yield (partition_id, number), (
                    shard.token_ids[indices],
                    1 if shard.split else self.sweep.value.slots,
                )

    def supply(self, partition_and_requests: Iterable) -> Iterator[Message]:
        partition = next(requests := iter(partition_and_requests))
        for (partition_id, shard_id), (token_ids, num_slots) in requests:
            yield (shard_id, partition_id), _RowState(
                token_ids,
                partition.state[:num_slots].take(token_ids // self.parts, axis=1),
            )

    def work(self, number: int, responses: Iterable[Message]) -> Iterator[Message]:
        if shard := self.shards.read(number):
            yield from self._sums(shard, _merge_sorted_rows(responses).state)

    def work_on_files(self, vectors: VectorFiles, number: int) -> Iterator[Message]:
        if shard := self.shards.read(number):
            yield from self._sums(shard, vectors.take(shard.token_ids)[None])

    def _sums(self, shard: Shard, state: np.ndarray) -> Iterator[Message]:
        totals, rows, weight = self.sweep.value.work(shard, state)
        yield (self.collector(shard.number), shard.number), (None, ShardSums(totals))
        for partition_id, indices in (
            () if rows is None else _group_by_partition(shard.token_ids, self.parts)
        ):
            yield (partition_id, shard.number), (
                shard.token_ids[indices],
                ShardSums({}, rows[indices], weight),
            )

    def update(self, partition_and_sums: Iterable) -> Iterator[_RowState]:
        partition, shard_pass = (
            next(messages := iter(partition_and_sums)),
            self.sweep.value,
        )
        totals = {}
        sums = np.zeros((len(partition.token_ids), shard_pass.row_width))
        for _, (token_ids, (shard_totals, rows, weight)) in messages:
            if rows is None:
                totals = sum_totals([totals, shard_totals])
            else:
                sums[token_ids // self.parts] += np.float64(weight) * rows
        yield _RowState(
            partition.token_ids, shard_pass.update(partition.state, sums), totals
        )


def _release_resources(cleanups: Iterable[Callable]) -> None:
    for cleanup in cleanups:
        cleanup()


def _get_target_partition(key: tuple[int, int]) -> int:
    return key[0]


def _reduce_totals(messages: Iterable[Message]) -> Iterator[Totals]:
    yield sum_totals(sums.totals for _, (_, sums) in messages)


def _group_by_partition(
    token_ids: np.ndarray, parts: int
) -> Iterable[tuple[int, np.ndarray]]:
    """Return (partition id, indices into ``token_ids``) for each partition that holds any of the ids."""
    order = np.argsort(token_ids % parts, kind="stable")
    partition_ids, offsets = np.unique(token_ids[order] % parts, return_index=True)
    return zip(partition_ids.tolist(), np.split(order, offsets[1:]))


def _partition_state(packed: DataFrame, parts: int) -> RDD:
    shuffled_rdd = packed.rdd.flatMap(
        partial(_split_rows_by_partition, parts)
    ).partitionBy(parts, _get_target_partition)
    return shuffled_rdd.mapPartitions(
        lambda messages: [_merge_sorted_rows(messages)], preservesPartitioning=True
    )


def _split_rows_by_partition(
    parts: int, packed: tuple[bytes, bytes]
) -> Iterator[Message]:
    token_ids, state = map(_from_bytes, packed)
    return (
        ((partition_id, 0), _RowState(token_ids[indices], state[:, indices]))
        for partition_id, indices in _group_by_partition(token_ids, parts)
    )


def _merge_sorted_rows(messages: Iterable[Message]) -> _RowState:
    chunks = [rows for _, rows in messages]
    token_ids = np.concatenate([chunk.token_ids for chunk in chunks])
    order = np.argsort(token_ids)
    return _RowState(
        token_ids[order],
        np.hstack([chunk.state for chunk in chunks]).take(order, axis=1),
    )


def _extract_state(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return (
        to_numpy(rows["state"]).reshape(len(rows), -1, dimension).swapaxes(0, 1).copy()
    )


def _serialize_rows(
    dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        token_ids = _to_bytes(to_numpy(batch["token_id"]))
        state = _to_bytes(_extract_state(batch, dimension))
        yield pa.record_batch({"token_ids": [token_ids], "state": [state]})


def _serialize_partitions(
    rows: RowReplicas, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id in (
        index for batch in batches for index in batch["id"].to_pylist()
    ):
        token_ids = rows.ids_of_part(partition_id)
        for chunk_ids in np.split(
            token_ids, range(_IDS_PER_PART, len(token_ids), _IDS_PER_PART)
        ):
            yield pa.record_batch(
                {
                    "token_ids": [_to_bytes(chunk_ids)],
                    "state": [_to_bytes(rows.take(chunk_ids))],
                }
            )


def _deserialize_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in (row for batch in batches for row in batch.to_pylist()):
        token_ids, state = map(_from_bytes, record.values())
        yield pa.record_batch(
            {"token_id": token_ids, "state": to_arrow(np.hstack(state))}
        )


def _to_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _from_bytes(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(content))
