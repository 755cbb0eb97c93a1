"""Encode examples and split them into bounded-size shards for tasks to read."""

import math
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import (
    COMPACT_PARQUET_OPTIONS,
    SHARD_ROWS,
    ScratchTable,
    run_concurrently,
    limit,
    ship_package,
)
from tonemill.operators.features import mean_vectors
from tonemill.operators.lookup import TokenMatches
from tonemill.training.blocks import (
    NUM_LANES,
    Permutations,
    read_block_group,
    store_blocks,
)
from tonemill.training.vector_files import VectorFiles

_MIN_ROWS_PER_TASK = 8192
_END_OF_POST = -1


class Shard(NamedTuple):
    """A subset of the examples from a single split.

    Attributes:
        inputs: pooled features, or sequences of indices into ``token_ids``.
        token_ids: the sorted ids of the embedding rows that the shard uses. Empty for pooled features.
        split: the split that an evaluation shard reports metrics for, or None for a training shard.
    """

    number: int
    inputs: np.ndarray
    labels: np.ndarray
    token_ids: np.ndarray
    split: str | None


class PoolingVectors(NamedTuple):
    """The word vectors that a task uses to compute pooled features for posts stored as token ids.

    Attributes:
        unknown: the out-of-vocabulary token id, which is greater than all other ids.
    """

    vectors: VectorFiles
    unknown: int

    def features(self, posts: np.ndarray) -> np.ndarray:
        """Return each post's mean vector, given a flat array of token ids with ``_END_OF_POST`` after each post."""
        ends = np.flatnonzero(posts == _END_OF_POST)
        token_ids, indices = _factorize_ids(np.delete(posts, ends))
        offsets = np.append(0, ends - np.arange(len(ends)))
        vectors = self.vectors.take(token_ids[token_ids < self.unknown])
        return mean_vectors(
            TokenMatches(offsets, indices, vectors, []), self.vectors.dimension
        )


class _BlockGroups(NamedTuple):
    """A range of block groups in one directory. Each group is read as one shard."""

    folder: str
    dtype: type
    split: str | None
    permutations: Permutations
    numbers: range
    pooling: PoolingVectors | None


@dataclass(frozen=True)
class Shards:
    """The shards of one pass, numbered from 0. Holds only their locations, so it is cheap to send to every task."""

    hands: tuple[_BlockGroups, ...]

    def __len__(self) -> int:
        return sum(len(groups.numbers) for groups in self.hands)

    @property
    def of_workers(self) -> list[int]:
        """The indices of the training shards."""
        splits = (groups.split for groups in self.hands for _ in groups.numbers)
        return [index for index, split in enumerate(splits) if split is None]

    def followed_by(self, other: "Shards") -> "Shards":
        """Concatenate these shards with ``other`` so both are processed in one pass."""
        return Shards(self.hands + other.hands)

    def read(self, number: int) -> Shard | None:
        """Read one shard, or return None if it is empty."""
        offset = number
        for groups in self.hands:
            if offset < len(groups.numbers):
                break
            offset -= len(groups.numbers)
        inputs, labels = read_block_group(
            groups.folder, groups.permutations.hand(groups.numbers[offset])
        )
        if not labels:
            return None
        inputs = np.frombuffer(inputs, groups.dtype)
        token_ids = np.empty(0, np.int64)
        if groups.pooling:
            inputs = groups.pooling.features(inputs)
        elif inputs.dtype.kind == "i":
            token_ids, inputs = _factorize_ids(inputs)
        return Shard(
            number,
            inputs.reshape(len(labels), -1),
            np.frombuffer(labels, np.int8),
            token_ids,
            groups.split,
        )


class Examples:
    """Encoded examples staged in the shared directory. Use as a context manager, which deletes them on exit.

    Training rows are counted, sharded and stored separately, so rows from other splits cannot affect the model.

    Args:
        rows: a DataFrame with ``line_no``, ``split``, ``label`` and the column named by ``inputs``, which holds arrays
            of floats or token ids.
        watch: the splits to evaluate, in full and without dropout, at every epoch boundary. May include ``train``.
        pooling: if given, the inputs are the token ids of whole posts, and shards contain their pooled features.

    Attributes:
        fingerprint: a hash of the examples, used to verify that the data is unchanged when resuming from a checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        inputs: str,
        watch: Sequence[str] = ("val",),
        pooling: PoolingVectors | None = None,
    ):
        self.spark = rows.sparkSession
        self.watch = tuple(watch)
        self._pooling = pooling
        ship_package(self.spark)
        has_token_ids = rows.schema[inputs].dataType.elementType.typeName() in (
            "integer",
            "long",
        )
        self._dtype, self._codec = (
            (np.int32, "zstd") if has_token_ids else (np.float32, "snappy")
        )
        bytes_col = F.arrow_udf(
            _make_bytes_encoder(self._dtype, mark_ends=bool(pooling)), "binary"
        )(inputs).alias("inputs")
        encoded_df = rows.filter(F.col("split").isin("train", *watch)).select(
            "line_no", "split", "label", bytes_col
        )
        self._encoded = ScratchTable(
            encoded_df, options=COMPACT_PARQUET_OPTIONS | {"compression": self._codec}
        )
        split_stats = (
            self._encoded.rows.groupBy("split")
            .agg(F.count("*"), F.bit_xor(F.xxhash64("*")))
            .collect()
        )
        self._sizes = {split: num_rows for split, num_rows, _ in split_stats}
        self.fingerprint = sorted(map(tuple, split_stats)) + (
            [pooling.vectors.checksum] if pooling else []
        )
        self.train_rows = self._sizes.get("train", 0)
        self._stored: dict[tuple, ScratchTable] = {}
        self._locks = defaultdict(threading.Lock)

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *exc_info) -> None:
        for table in (self._encoded, *self._stored.values()):
            table.remove()

    @cached_property
    def watched(self) -> Shards:
        """The evaluation shards of the monitored splits."""
        return self.in_fixed_shards(self.watch)

    def prepare(self, seed: int, cycles: int, workers: int) -> None:
        """Write the training and evaluation blocks concurrently, instead of lazily on first use."""
        run_concurrently(
            self.spark,
            lambda: self.watched,
            lambda: next(self.dealt(seed, 0, cycles, workers), None),
        )

    def in_fixed_shards(self, splits: Sequence[str]) -> Shards:
        """Return single-block shards of the given splits, for aggregation passes that do not depend on the layout."""
        groups = []
        parallelism = self.spark.sparkContext.defaultParallelism
        max_rows = limit(self.spark, SHARD_ROWS)
        for split in filter(self._sizes.get, splits):
            num_rows = self._sizes[split]
            num_shards = max(
                math.ceil(num_rows / max_rows),
                min(parallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)),
            )
            path = self._blocks(split, num_shards, lanes=1, seed=0)
            groups.append(
                _BlockGroups(
                    path,
                    self._dtype,
                    split,
                    Permutations(num_shards),
                    range(num_shards),
                    self._pooling,
                )
            )
        return Shards(tuple(groups))

    def dealt(
        self, seed: int, epoch: int, cycles: int, workers: int
    ) -> Iterator[Shards]:
        """Yield one shard per worker for each cycle of an epoch, covering every training row exactly once.

        The seed and ``line_no`` determine a row's block. The seed and the epoch determine a block's shard.
        """
        if num_shards := cycles * workers:
            path = self._blocks("train", num_shards, NUM_LANES, seed)
            permutations = Permutations.drawn(num_shards, seed, epoch)
            for start in range(0, num_shards, workers):
                group_ids = range(start, start + workers)
                yield Shards(
                    (
                        _BlockGroups(
                            path,
                            self._dtype,
                            None,
                            permutations,
                            group_ids,
                            self._pooling,
                        ),
                    )
                )

    def _blocks(self, split: str, num_bundles: int, lanes: int, seed: int) -> str:
        """Return the path to a split's blocks, which are written on first use and reused across epochs and runs."""
        cache_key = (split, num_bundles, lanes, seed)
        bucket = _hash_bucket(num_bundles * lanes, seed)
        with self._locks[cache_key]:
            if cache_key not in self._stored:
                split_df = self._encoded.rows.filter(F.col("split") == split)
                bundle_id = (bucket / lanes).cast("int")
                lane_id = (bucket % lanes).cast("int")
                self._stored[cache_key] = store_blocks(
                    split_df, bundle_id, lane_id, num_bundles, self._codec
                )
            return self._stored[cache_key].path


def _hash_bucket(count: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(str(seed)), "line_no"), F.lit(count))


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the index of each input id within them."""
    encoded = pa.array(ids).dictionary_encode()
    token_ids, inverse = np.unique(
        to_numpy(encoded.dictionary).astype(np.int64), return_inverse=True
    )
    return token_ids, inverse.astype(np.int32)[to_numpy(encoded.indices)]


def _make_bytes_encoder(dtype: type, mark_ends: bool):
    """Return a function that serializes arrays to raw bytes, so they are copied whole instead of element by element."""
    terminator = dtype(_END_OF_POST).tobytes() if mark_ends else b""

    def encode(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy().astype(dtype)
        buffer = values.tobytes()
        end_offsets = np.cumsum(arrays.value_lengths().to_numpy()) * values.itemsize
        return pa.array(
            [
                buffer[start:end] + terminator
                for start, end in pairwise([0, *end_offsets.tolist()])
            ],
            pa.binary(),
        )

    return encode
