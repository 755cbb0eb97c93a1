"""Vectors stored in the shared directory, so each task can look up the few it needs without a shuffle."""

import math
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import (
    BROADCAST_BYTES,
    TaskFiles,
    is_shared_folder_mounted,
    limit,
    ship_package,
    shuffles_freed,
)

_PART_BYTES = 16 * 1024 * 1024
# Reads of rows within this distance of each other are coalesced into one range read, including the rows in between.
_GAP_BYTES = 8 * 1024


def should_store_in_files(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes of vectors should be read from files instead of broadcast.

    A broadcast goes through the Spark driver, and every Python worker keeps its own copy. Files in a mounted directory
    are cached once per machine and are just as fast to read, so the broadcast threshold is lower in that case.
    """
    return size > limit(spark, BROADCAST_BYTES) // (
        8 if is_shared_folder_mounted(spark) else 1
    )


class VectorFiles(NamedTuple):
    """Vectors with contiguous ids from 0, partitioned into files by id modulo ``parts`` and sorted by id in each file.

    Attributes:
        checksum: the checksum of all vectors, if they were written from a DataFrame.
    """

    files: TaskFiles
    parts: int
    dimension: int
    dtype: type
    checksum: int | None = None

    @classmethod
    def fresh(
        cls, spark: SparkSession, parts: int, dimension: int, dtype: type
    ) -> "VectorFiles":
        """Create an empty vector store whose partitions are written later."""
        return cls(TaskFiles.fresh(spark, "vectors"), parts, dimension, dtype)

    @classmethod
    def of(
        cls, table: DataFrame, size: int, dimension: int, dtype: type = np.float32
    ) -> "VectorFiles":
        """Write a DataFrame with ``size`` rows of ``token_id`` and ``vector`` to a new store, from the executors."""
        ship_package(table.sparkSession)
        parts = max(
            math.ceil(size * dimension * np.dtype(dtype).itemsize / _PART_BYTES), 1
        )
        store = cls.fresh(table.sparkSession, parts, dimension, dtype)

        def write_partition(partition: pa.Table) -> pa.Table:
            token_ids, indices = np.unique(
                to_numpy(partition["token_id"]), return_index=True
            )
            store.write_part(
                token_ids, vectors := to_numpy(partition["vector"])[indices]
            )
            return pa.table({"checksum": [crc32(vectors)]})

        keyed_df = table.select(
            "token_id", "vector", (F.col("token_id") % parts).cast("int").alias("part")
        )
        written_df = (
            keyed_df.repartitionById(parts, "part")
            .groupBy("part")
            .applyInArrow(write_partition, "checksum bigint")
        )
        with shuffles_freed(written_df) as checksums_df:
            return store._replace(
                checksum=checksums_df.agg(F.sum("checksum")).first()[0]
            )

    def write_part(self, token_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Write one complete partition. The input must be sorted by id."""
        self.files.write(
            str(token_ids[0] % self.parts),
            vectors.astype(self.dtype, copy=False).tobytes(),
        )

    def take(self, token_ids: np.ndarray) -> np.ndarray:
        """Look up the vectors for ``token_ids``, which must be sorted in ascending order."""
        vectors = np.empty((len(token_ids), self.dimension), self.dtype)
        rows, partition_ids = np.divmod(token_ids, self.parts)
        for partition_id in np.unique(partition_ids).tolist():
            indices = np.flatnonzero(partition_ids == partition_id)
            with self.files.open(str(partition_id)) as file:
                vectors[indices] = self._read(file, rows[indices])
        return vectors

    def _read(self, file: pa.NativeFile, rows: np.ndarray) -> np.ndarray:
        if isinstance(file, pa.MemoryMappedFile):
            return np.frombuffer(file.read_buffer(), self.dtype).reshape(
                -1, self.dimension
            )[rows]
        row_bytes = self.dimension * np.dtype(self.dtype).itemsize
        is_range_start = np.append(True, np.diff(rows) * row_bytes > _GAP_BYTES)
        starts = rows[is_range_start]
        range_ids = np.cumsum(is_range_start) - 1
        lengths = rows[np.roll(is_range_start, -1)] + 1 - starts
        buffer = b"".join(
            map(
                file.read_at,
                (lengths * row_bytes).tolist(),
                (starts * row_bytes).tolist(),
            )
        )
        fetched_rows = np.frombuffer(buffer, self.dtype).reshape(
            lengths.sum(), self.dimension
        )
        return fetched_rows[rows + (np.cumsum(lengths) - lengths - starts)[range_ids]]
