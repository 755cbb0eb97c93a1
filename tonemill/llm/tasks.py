"""Helpers for running NumPy and Arrow code on size-bounded batches and groups of a DataFrame."""

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.arrays import to_numpy
from tonemill.cluster import ship_package, get_shuffle_partitions

Columns = Sequence[Sequence]

# Bytes of text a task processes at once. The derived word and hash arrays use about 30 times as much memory.
BATCH_BYTES = 2 * 1024 * 1024
# Bytes of text per block for map-side pre-aggregation of key counts. Larger blocks reduce shuffle volume.
BLOCK_BYTES = 4 * 1024 * 1024

_GROUPS_PER_TASK = 8
# Spark tracks every map/reduce task pair, so above this limit it is cheaper to assign more groups to each task.
_MAX_TASKS = 2**17
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size in bytes, unless the session already does."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * BLOCK_BYTES)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns in ``schema`` order."""
    schema, build_batch = _prepare_batch_builder(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        # The Python worker is reused, and its next task may need the memory for NumPy rather than for Arrow.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def dealt(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition groups evenly by an integer ``key`` in ``[0, count)``. Each task handles its groups sequentially."""
    return rows.repartitionById(
        min(count, num_tasks_for_groups(rows.sparkSession, count)), key
    )


def num_tasks_for_groups(spark: SparkSession, groups: float) -> int:
    """Return the number of tasks to use for the given number of size-bounded groups."""
    return max(
        get_shuffle_partitions(spark),
        min(group_count(groups, _GROUPS_PER_TASK), _MAX_TASKS),
    )


class DuplicateSalter:
    """Salts the hashes of duplicate rows within a task, so that a heavily duplicated row can be spread out.

    The first occurrence keeps its unsalted hash. Duplicates are interchangeable, so a retried task partitions the same
    rows the same way, regardless of input order.
    """

    def __init__(self):
        self._seen = Counter()
        self._origin = TaskContext.get().partitionId() << 32

    def of(self, hashes: pa.Array) -> list[int]:
        salted = []
        for row_hash in hashes.to_pylist():
            salted.append(
                row_hash ^ (self._origin + self._seen[row_hash])
                if row_hash in self._seen
                else row_hash
            )
            self._seen[row_hash] += 1
        return salted


def map_groups(
    rows: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    schema, build_batch = _prepare_batch_builder(rows, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    schema, build_batch = _prepare_batch_builder(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            build_batch(func(left_group, right_group))
        ),
        schema,
    )


def _prepare_batch_builder(
    rows: DataFrame, schema: StructType | str
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            _as_array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return schema, build_batch


def _as_array(column: Sequence, kind: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, size: int = BATCH_BYTES
) -> list[slice]:
    """Split a column into slices of about ``size`` bytes. Texts are not split, so a slice may overrun by one text."""
    byte_lengths = to_numpy(pc.binary_length(texts).fill_null(0)).astype(np.int64)
    return runs((np.cumsum(byte_lengths) - byte_lengths) // size)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], size)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each may hold a large serialized value."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def get_binary_buffers(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the values' offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def frozen(value: Any) -> bytes:
    """Pickle and zstd-compress a value. Spark's own codec favours speed and leaves text at least 50% larger."""
    pickled = pickle.dumps(value)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def thawed(content: bytes) -> Any:
    """Decompress and unpickle a value serialized by :func:`frozen`."""
    return pickle.loads(pa.decompress(content[8:], int.from_bytes(content[:8]), "zstd"))


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than the hash table of a plain ``np.unique``."""
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of concatenated segments with the given lengths, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_count(total: int | None, per_group: int, min_groups: int = 1) -> int:
    """Return the number of groups needed to hold ``total`` items with at most ``per_group`` in each."""
    return max(min_groups, math.ceil((total or 0) / per_group))


def hash_bucket(count: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a bucket id in ``[0, count)``. The id is deterministic, so it is stable across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions. Null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
