"""Bin packing of tokenized documents into fixed-capacity training sequences.

Packing uses only piece lengths, so tokens are not shuffled at this stage. Pieces are sorted by length and distributed
round-robin across bounded partitions, giving each a similar length distribution. Each partition runs best-fit
decreasing and compares its sequence count with a lower bound from dual feasible functions (Fekete and Schepers, 2001).
If they match, the partition is certified optimal and is final. The non-full sequences of the other partitions are
reshuffled and repacked. A new packing is accepted only if it is no worse, so the sequence count never increases.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.arrays import to_numpy
from tonemill.cluster import ScratchTable, materialize
from tonemill.llm import tasks
from tonemill.llm.tokenizing import Encoder, compute_checksums, distribute_encoder
from tonemill.operators.ranking import with_position

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PACKED_PIECES_SCHEMA = f"{_PIECES_SCHEMA}, number bigint, sequence_id bigint, offset bigint, certified boolean, has_room boolean"
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Pack documents into training sequences with ``sequence_id``, unpadded token ``ids`` and ``pieces``.

    Each piece records its ``offset`` and ``length`` in ``ids``, its ``doc_id`` and its ``start`` in the document, as
    needed for cross-document attention masking. Texts are tokenized once, and no aggregation group is larger than one
    sequence. Edge cases are handled as in :func:`chunk_documents`, and empty input returns an empty DataFrame.
    """
    chunks = chunk_documents(docs, tokenizer_path, capacity, end_id, with_ids=True)
    pieces = ScratchTable(
        chunks.withColumn("row_no", F.monotonically_increasing_id())
    ).rows
    packed = pack_pieces(pieces, capacity, keep=["row_no"]).join(
        pieces.select("row_no", "ids"), "row_no"
    )
    piece_with_ids = F.struct(
        F.struct("offset", "length", "doc_id", "start").alias("piece"), "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_with_ids)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.piece").alias("pieces"),
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. Only documents longer than
    ``capacity`` are split, and every piece after the first is full. Null or empty text produces just ``end_id``. Every
    row counts as a document, including duplicates and rows with a null id. Other columns are ignored.

    Args:
        with_ids: whether to also return the token ids in an ``ids`` column.
    """
    chunk_fn = partial(
        _cut,
        distribute_encoder(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
        with_ids,
    )
    return tasks.map_batches(
        tasks.select_id_and_text(docs),
        chunk_fn,
        _PIECES_SCHEMA + ", ids array<int>" * with_ids,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 32_768,
    exchanges: int = 2,
    keep: Sequence[str] = (),
    copies_apart: bool = False,
) -> DataFrame:
    """Assign each piece from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are laid out contiguously from offset 0. ``certified`` indicates whether the last partition to pack the piece
    met its lower bound. Ties on length are broken by ``doc_id``, so the result is independent of input order. Duplicate
    rows are each packed, and empty input returns an empty DataFrame.

    Args:
        partition_pieces: approximate number of pieces a task packs at a time.
        exchanges: maximum number of repacking rounds for partitions that miss their lower bound.
        keep: additional narrow columns to pass through with each piece.
        copies_apart: whether duplicate pieces must go to different sequences, so a model cannot copy between them.
    """
    schema = StructType(
        [*StructType.fromDDL(_PACKED_PIECES_SCHEMA), *pieces.select(*keep).schema]
    )
    materialized = materialize(
        pieces.select(*_PIECE_COLUMNS, *keep, F.spark_partition_id().alias("origin"))
    )
    numbered = with_position(
        materialized, ["length", "doc_id", "piece", "ids_crc32", "origin"], "number"
    )
    pending = numbered.withColumn("sequence_id", F.col("number"))
    num_pending = materialized.count()
    needs_repack = F.col("has_room") & ~F.col("certified")
    finalized_dfs = []
    for round_no in range(exchanges + 1):
        num_groups = tasks.group_count(num_pending, partition_pieces)
        group = (
            tasks.hash_bucket(num_groups, "sequence_id", F.lit(round_no))
            if round_no
            else F.col("number") % num_groups
        )
        grouped = pending.select(
            *_PIECE_COLUMNS,
            *keep,
            "number",
            "sequence_id",
            group.cast("int").alias("group"),
        )
        partitioned = tasks.dealt(grouped, "group", num_groups)
        packed = tasks.map_groups(
            partitioned, "group", partial(_repack, capacity, keep, copies_apart), schema
        )
        if round_no == exchanges or num_groups == 1:
            break
        packed = materialize(packed)
        pending = packed.filter(needs_repack)
        if not (num_pending := pending.count()):
            break
        finalized_dfs.append(packed.filter(~needs_repack))
    return reduce(DataFrame.union, finalized_dfs, packed).drop("number", "has_room")


def best_fit(
    lengths: np.ndarray, capacity: int, kinds: Sequence | None = None
) -> np.ndarray:
    """Assign each item, in order, to the fullest bin it fits in and return the bin indices.

    Consecutive items with equal ``kinds`` are assigned to different bins.
    """
    free_sizes = []
    bins_by_free_size = {}
    bins = []
    num_bins = 0
    for _, group in groupby(
        zip(kinds or range(len(lengths)), lengths.tolist()), itemgetter(0)
    ):
        updated_bins = []
        for _, length in group:
            idx = bisect_left(free_sizes, length)
            if idx == len(free_sizes):
                bin_id = num_bins
                free_size = capacity
                num_bins = num_bins + 1
            else:
                free_size = free_sizes[idx]
                bin_id = bins_by_free_size[free_size].pop()
                if not bins_by_free_size[free_size]:
                    del free_sizes[idx], bins_by_free_size[free_size]
            bins.append(bin_id)
            updated_bins.append((free_size - length, bin_id))
        for remaining, bin_id in filter(itemgetter(0), updated_bins):
            if remaining not in bins_by_free_size:
                insort(free_sizes, remaining)
            bins_by_free_size.setdefault(remaining, []).append(bin_id)
    return np.array(bins, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths that fit in one bin to values that still fit, so the sum of those values also
    gives a bound. This evaluates the identity and several step functions at every threshold ``t``, first rounding
    lengths below ``t`` down to zero and lengths above ``capacity - t`` up to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    num_large_items = len(lengths) - tasks.lengths_to_offsets(counts)[high]
    functions = [sizes]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * steps, quotient * capacity))
    bounds = []
    for values in functions:
        prefix_sums = tasks.lengths_to_offsets(values * counts)
        bounds.append(
            (
                num_large_items
                - (prefix_sums[low] - prefix_sums[high]) // values[capacity]
            ).max()
        )
    return int(max(bounds))


def _cut(
    get_encoder: Callable[[], Encoder],
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_bytes(batches):
        ids, doc_offsets = get_encoder().encode(batch["text"], end_id)
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - tasks.lengths_to_offsets(piece_counts)[doc_idx]
        )
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        piece_offsets = tasks.lengths_to_offsets(end - start)
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            start,
            end - start,
            compute_checksums(ids, piece_offsets),
        ]
        yield (
            [*columns, pa.ListArray.from_arrays(piece_offsets, ids.astype(np.int32))]
            if with_ids
            else columns
        )


def _repack(
    capacity: int, keep: Sequence[str], copies_apart: bool, pieces: pa.Table
) -> tasks.Columns:
    """Repack a group of whole sequences. Each sequence's id is the globally unique ``number`` of its first piece."""
    pieces = pieces.sort_by([("number", "descending")])
    lengths = to_numpy(pieces["length"])
    numbers = to_numpy(pieces["number"])
    if lengths[0] > capacity:
        raise ValueError(
            f"A piece of {lengths[0]} tokens does not fit a sequence of {capacity}."
        )
    previous_bins = np.unique(to_numpy(pieces["sequence_id"]), return_inverse=True)[1]
    piece_keys = (
        list(zip(*pieces.select(_PIECE_COLUMNS).to_pydict().values()))
        if copies_apart
        else None
    )
    bins = min(best_fit(lengths, capacity, piece_keys), previous_bins, key=np.max)
    loads = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        tasks.lengths_to_offsets(lengths[order])[:-1]
        - tasks.lengths_to_offsets(loads)[bins[order]]
    )
    sequence_ids = numbers[np.unique(bins, return_index=True)[1]]
    certified = np.full(
        len(bins), len(loads) == bin_count_lower_bound(lengths, capacity)
    )
    assignment_cols = (
        numbers,
        sequence_ids[bins],
        offsets,
        certified,
        loads[bins] < capacity,
    )
    return (
        *pieces.select(_PIECE_COLUMNS).columns,
        *assignment_cols,
        *pieces.select(keep).columns,
    )
