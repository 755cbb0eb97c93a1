"""Exact nearest neighbour search by inner product, implemented as a block matrix join on int8 codes.

Vectors are grouped into blocks and quantized to int8. Each task holds one query block in memory and streams through a
stripe of candidate blocks. Multiplying two tiles of codes estimates every score with a bounded quantization error, so
a pair is pruned if its upper bound is below the ``k``-th best lower bound. The few remaining pairs are rescored in
double precision, and the per-stripe results are merged with a heap. No true neighbour is ever pruned, so recall is 1.

Candidate blocks are written once to the shared folder, from which each task reads its stripe. This avoids shuffling a
copy of them for every query block, and a retried task only has to reread its stripe.
"""

import heapq
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import ScratchTable, run_concurrently, get_shuffle_partitions
from tonemill.files import task_file_system
from tonemill.llm import tasks

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_TILE_QUERIES = 256
_MAX_STRIPES = 64
_QUERIES_PER_MERGE_GROUP = 256
_MAX_QUANTIZED_VALUE = 127
# Tolerance for double-precision rounding error, relative to the vector norm.
_EPSILON = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 2048,
    query_block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are ignored. A candidate with the same id as the query is excluded, ties are broken by
    the smaller id, and a query with fewer than ``k`` candidates returns all of them. Rows are dropped if the id is null
    or the vector is null, empty, all zeros, or contains a null or non-finite value. Ids are deduplicated by keeping the
    greatest vector, and shorter vectors are zero-padded. Empty input returns an empty DataFrame.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    spark = candidates.sparkSession
    queries, candidates = _filter_valid_embeddings(queries), _filter_valid_embeddings(
        candidates
    )
    stats_actions = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first
        for df in (queries, candidates)
    )
    (num_queries, query_width), (num_candidates, width) = run_concurrently(
        spark, *stats_actions
    )
    width = max(width or 0, query_width or 0)
    num_query_blocks = tasks.group_count(num_queries, query_block_rows)
    num_candidate_blocks = tasks.group_count(num_candidates, block_rows)
    stripes = min(
        num_candidate_blocks,
        _MAX_STRIPES,
        tasks.group_count(get_shuffle_partitions(spark), num_query_blocks),
    )

    block = F.col("block")
    striped = _packed(candidates, num_candidate_blocks, width).select(
        (block % stripes).alias("stripe"), "content"
    )
    candidate_table = ScratchTable(striped, "stripe", options=_SINGLE_ROW_GROUP_OPTIONS)
    cell_id = F.explode(F.sequence(block * stripes, (block + 1) * stripes - 1)).alias(
        "cell"
    )
    cells = _packed(queries, num_query_blocks, width).select(cell_id, "content")
    stripe_top_k = tasks.map_batches(
        tasks.dealt(cells, "cell", num_query_blocks * stripes),
        partial(_search_cells, k, candidate_table.path, stripes),
        "query_id bigint, vec_ids array<bigint>, scores array<double>",
    )
    num_groups = tasks.group_count(num_queries, _QUERIES_PER_MERGE_GROUP)
    grouped = tasks.dealt(
        stripe_top_k.withColumn("group", tasks.hash_bucket(num_groups, "query_id")),
        "group",
        num_groups,
    )
    return tasks.map_groups(grouped, "group", partial(_merge_top_k, k), _RESULT_SCHEMA)


class Quantized(NamedTuple):
    """Vectors and their int8 quantization. ``errors`` bounds the L2 distance from ``scales * codes`` to each vector."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantized":
        scales = np.abs(vectors).max(axis=1).astype(np.float64) / _MAX_QUANTIZED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled)
        norms = np.linalg.norm(scaled, axis=1) * scales
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + _EPSILON * norms
        return cls(ids, vectors, codes.astype(np.int8), scales, norms, errors)

    def rows(self, row_slice: slice) -> "Quantized":
        return Quantized(*(field[row_slice] for field in self))

    def score_bounds(self, other: "Quantized") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise inner products, using the Cauchy-Schwarz inequality."""
        # NumPy has no fast integer matmul, but float32 is exact as long as the sums stay below 2**24.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        estimate = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        margin = np.outer(self.errors, other.lengths) + np.outer(
            self.lengths + self.errors, other.errors
        )
        return estimate - margin, estimate + margin


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return rows.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _packed(rows: DataFrame, num_blocks: int, width: int) -> DataFrame:
    deduped = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    bucketed = tasks.dealt(
        deduped.withColumn("block", tasks.hash_bucket(num_blocks, "vec_id")),
        "block",
        num_blocks,
    )
    return tasks.map_groups(
        bucketed, "block", partial(_quantize_block, width), "block int, content binary"
    )


def _quantize_block(width: int, rows: pa.Table) -> tasks.Columns:
    embeddings = rows["embedding"].combine_chunks()
    values = to_numpy(embeddings.flatten())
    vectors = np.zeros((len(embeddings), width), values.dtype)
    vectors[np.arange(width) < to_numpy(embeddings.value_lengths())[:, None]] = values
    return rows["block"][:1], [
        pickle.dumps(Quantized.of(to_numpy(rows["vec_id"]), vectors))
    ]


def _read_stripe_blocks(folder: str, stripe: int) -> Iterator[Quantized]:
    """Yield a stripe's blocks, loading one at a time. The stripe may be empty, but the folder must exist."""
    fs, path = task_file_system(folder)
    for entry in fs.get_file_info(FileSelector(path, recursive=True)):
        if (
            entry.path.startswith(f"{path}/stripe={stripe}/")
            and entry.extension == "parquet"
        ):
            with pq.ParquetFile(entry.path, filesystem=fs) as file:
                for group in range(file.num_row_groups):
                    yield from map(
                        pickle.loads,
                        file.read_row_group(group, use_threads=False)[
                            "content"
                        ].to_pylist(),
                    )


def _search_cells(
    k: int, folder: str, stripes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for cell in tasks.iter_rows(batches):
        queries = pickle.loads(cell["content"])
        scores, ids = np.full((len(queries.ids), k), -np.inf), np.zeros(
            (len(queries.ids), k), np.int64
        )
        for candidates in _read_stripe_blocks(folder, cell["cell"] % stripes):
            for start in range(0, len(scores), _TILE_QUERIES):
                tile = slice(start, start + _TILE_QUERIES)
                scores[tile], ids[tile] = _update_top_k(
                    queries.rows(tile), candidates, scores[tile], ids[tile]
                )
        is_filled = scores > -np.inf
        offsets = tasks.lengths_to_offsets(is_filled.sum(axis=1))
        yield queries.ids, *(
            pa.ListArray.from_arrays(offsets, values[is_filled])
            for values in (ids, scores)
        )


def _update_top_k(
    queries: Quantized, candidates: Quantized, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one tile into the running top-k and return the updated scores and ids, highest score first."""
    num_queries, k = scores.shape
    lower, upper = queries.score_bounds(candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match] = -np.inf
    threshold = np.partition(np.hstack([scores, lower]), -k, axis=1)[:, [-k]]
    rows, cols = np.nonzero((upper >= threshold) & ~is_self_match)

    # Sum each pair independently so that identical vectors get identical scores regardless of position.
    exact_scores = np.empty(len(rows))
    batch_size = len(candidates.ids)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products = (
            queries.vectors[rows[batch]].astype(np.float64)
            * candidates.vectors[cols[batch]]
        )
        exact_scores[batch] = products.sum(axis=1)

    rows = np.concatenate([np.repeat(np.arange(num_queries), k), rows])
    scores = np.concatenate([scores.ravel(), exact_scores])
    ids = np.concatenate([ids.ravel(), candidates.ids[cols]])
    top_k = np.lexsort([ids, -scores, rows])[
        tasks.lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(k)
    ]
    return scores[top_k], ids[top_k]


def _merge_top_k(k: int, lists: pa.Table) -> tasks.Columns:
    merged = []
    for query_id, rows in groupby(
        lists.sort_by("query_id").to_pylist(), key=lambda row: row["query_id"]
    ):
        stripe_results = [zip(row["vec_ids"], row["scores"]) for row in rows]
        nearest = islice(
            heapq.merge(*stripe_results, key=lambda pair: (-pair[1], pair[0])), k
        )
        merged += [(query_id, rank, *pair) for rank, pair in enumerate(nearest, 1)]
    return list(zip(*merged)) or [[]] * 4
