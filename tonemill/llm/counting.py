"""Exact corpus-wide counts of hashed keys, sent back to the document blocks that contain those keys.

Shuffling one row per word or shingle would move many times the size of the corpus. Instead, each block of documents
pre-aggregates its keys and emits *partial counts*, one packed row per hash bucket. Each bucket sums its partial counts
and responds to every row with the totals in the original key order. The numbers of blocks and buckets scale with the
corpus, and even the hottest key adds only one entry per block to its bucket.

Packed rows get smaller as the corpus grows, so they are built and read as flat buffers rather than row by row.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonemill.arrays import to_numpy
from tonemill.llm import tasks

PARTIAL_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
RESPONSE_SCHEMA = "block int, bucket int, answers binary"


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition 64-bit keys by their upper 32 bits, so bucket IDs follow key order."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def parcels(
    block_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    num_buckets: int,
    key_type: type,
    count_type: type = np.uint32,
) -> tasks.Columns:
    """Pack sorted keys and their counts into ``PARTIAL_COUNTS_SCHEMA`` rows, one per non-empty bucket.

    ``counts`` either has one value per key or is empty. If ``key_type`` is ``np.uint32``, only the lower 32 bits of
    each key are sent.
    """
    bucket_ids = assign_buckets(keys, num_buckets)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(bucket_starts, len(keys))
    return (
        np.full(len(bucket_starts), block_id, np.int32),
        bucket_ids[bucket_starts],
        pack_arrays(keys.astype(key_type), offsets),
        pack_arrays(counts.astype(count_type), np.minimum(offsets, len(counts))),
    )


def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a single flat array of ``dtype``."""
    chunks = [
        tasks.get_binary_buffers(chunk)[0]
        for chunk in column.cast(pa.large_binary()).chunks
        if len(chunk)
    ]
    return np.frombuffer(b"".join(chunks), dtype)


def sum_counts_by_key(
    bucket: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys, their total counts, and the index of each input key in the distinct keys."""
    keys, inverse = np.unique(
        unpack_arrays(bucket["keys"], key_type), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, unpack_arrays(bucket["counts"], np.uint32)).astype(
            np.int64
        ),
        inverse,
    )


def build_responses(
    bucket: pa.Table, key_type: type, values: np.ndarray
) -> tasks.Columns:
    """Pack ``values``, one per input key, into a ``RESPONSE_SCHEMA`` row for each row of ``bucket``."""
    offsets = tasks.lengths_to_offsets(
        to_numpy(pc.binary_length(bucket["keys"])) // np.dtype(key_type).itemsize
    )
    return bucket["block"], bucket["bucket"], pack_arrays(values, offsets)


def total_counts(
    partial_counts: DataFrame, num_buckets: int, key_type: type, count_type: type
) -> DataFrame:
    """Sum partial counts across blocks and return the totals as responses, capped at the maximum of ``count_type``."""
    respond_fn = partial(_respond_with_totals, key_type, count_type)
    return tasks.map_groups(
        tasks.dealt(partial_counts, "bucket", num_buckets),
        "bucket",
        respond_fn,
        RESPONSE_SCHEMA,
    )


def received(responses: pa.Table, dtype: type) -> np.ndarray:
    """Unpack one block's responses, in the order in which the block sent its keys."""
    return unpack_arrays(responses.sort_by("bucket")["answers"], dtype)


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one row of a binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _respond_with_totals(
    key_type: type, count_type: type, bucket: pa.Table
) -> tasks.Columns:
    _, totals, inverse = sum_counts_by_key(bucket, key_type)
    return build_responses(
        bucket,
        key_type,
        np.minimum(totals, np.iinfo(count_type).max).astype(count_type)[inverse],
    )
