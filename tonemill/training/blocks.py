"""Training examples in small blocks, which are written once and reassigned to the workers every epoch.

This is a two-level shuffle (Xu et al., 2022). A seeded hash assigns each row to a *bundle* (a storage partition) and a
*lane* (a bucket within it). Rows that share both form a block, so each block is a random sample. A worker's
*block group* has one block from each lane, and the bundles are permuted independently for each lane. The worker then
shuffles the rows within its block group.

Spark writes one Parquet file per bundle, with one row group per block. A task reads only the row groups of its block
group, so an epoch needs no Spark shuffle or write of the features, and losing an executor loses no data.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame

from tonemill.arrays import to_numpy
from tonemill.cluster import ScratchTable, get_shuffle_partitions, shuffles_freed
from tonemill.files import task_file_system

NUM_LANES = 32

_BLOCK_SCHEMA = "bundle int, lane int, inputs binary, labels binary"
_ROW_GROUP_PER_BLOCK_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_BUNDLES_PER_TASK = 8
_NUM_READERS = 8


class Permutations(NamedTuple):
    """One permutation of the bundles per lane. They are affine, so their size does not grow with the corpus."""

    bundles: int
    strides: tuple[int, ...] = (1,)
    shifts: tuple[int, ...] = (0,)

    @classmethod
    def drawn(cls, bundles: int, seed: int, epoch: int) -> "Permutations":
        """Sample the permutations for one epoch."""
        rng = np.random.default_rng([seed, epoch])
        strides = []
        while len(strides) < NUM_LANES:
            if math.gcd(stride := int(rng.integers(bundles)), bundles) == 1:
                strides.append(stride)
        return cls(
            bundles,
            tuple(strides),
            tuple(rng.integers(bundles, size=NUM_LANES).tolist()),
        )

    def hand(self, group_no: int) -> dict[int, list[int]]:
        """Return a block group's lanes by bundle. Groups 0 to ``bundles - 1`` cover every block exactly once."""
        lanes_by_bundle = defaultdict(list)
        for lane, (stride, shift) in enumerate(zip(self.strides, self.shifts)):
            lanes_by_bundle[(stride * group_no + shift) % self.bundles].append(lane)
        return lanes_by_bundle


def store_blocks(
    rows: DataFrame, bundle: Column, lane: Column, bundles: int, codec: str
) -> ScratchTable:
    """Write rows of ``line_no``, ``label`` and binary ``inputs`` as blocks, each sorted by ``line_no``."""
    num_partitions = min(
        bundles,
        max(get_shuffle_partitions(rows.sparkSession), bundles // _BUNDLES_PER_TASK),
    )
    assigned = rows.select(
        "line_no", "label", "inputs", bundle.alias("bundle"), lane.alias("lane")
    )
    blocks = (
        assigned.repartitionById(num_partitions, "bundle")
        .groupBy("bundle")
        .applyInArrow(_serialize_bundle, _BLOCK_SCHEMA)
    )
    with shuffles_freed(blocks) as serialized:
        return ScratchTable(
            serialized,
            "bundle",
            options=_ROW_GROUP_PER_BLOCK_OPTIONS | {"compression": codec},
        )


def read_block_group(
    folder: str, lanes_by_bundle: dict[int, list[int]]
) -> tuple[bytes, bytes]:
    """Read a block group's inputs and labels, concatenated in lane order. Empty blocks are not stored."""
    files, path = task_file_system(folder)
    with ThreadPoolExecutor(_NUM_READERS) as pool:
        blocks = sorted(
            chain.from_iterable(
                pool.map(
                    partial(_read_lanes, files, path),
                    lanes_by_bundle,
                    lanes_by_bundle.values(),
                )
            )
        )
    return b"".join(inputs for _, inputs, _ in blocks), b"".join(
        labels for *_, labels in blocks
    )


def _read_lanes(
    files: FileSystem, path: str, bundle: int, lanes: list[int]
) -> list[tuple]:
    blocks = []
    for file_info in files.get_file_info(
        FileSelector(f"{path}/bundle={bundle}", allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=files) as file:
                rows = file.read_row_groups(
                    list(_find_row_groups(file.metadata, lanes)), use_threads=False
                )
            records = zip(rows["lane"].to_pylist(), rows["inputs"], rows["labels"])
            blocks += [
                (lane, inputs.as_buffer(), labels.as_buffer())
                for lane, inputs, labels in records
                if lane in lanes
            ]
    return blocks


def _find_row_groups(footer: pq.FileMetaData, lanes: list[int]) -> Iterator[int]:
    for row_group in range(footer.num_row_groups):
        lane_stats = footer.row_group(row_group).column(0).statistics
        if any(lane in lanes for lane in range(lane_stats.min, lane_stats.max + 1)):
            yield row_group


def _serialize_bundle(bundle: pa.Table) -> pa.Table:
    rows = bundle.sort_by([("lane", "ascending"), ("line_no", "ascending")])
    block_starts = np.flatnonzero(np.diff(to_numpy(rows["lane"]), prepend=-1))
    inputs = [
        b"".join(block)
        for block in np.split(to_numpy(rows["inputs"]), block_starts[1:])
    ]
    labels = [
        block.tobytes()
        for block in np.split(to_numpy(rows["label"]).astype(np.int8), block_starts[1:])
    ]
    keys = {name: rows[name].take(block_starts) for name in ("bundle", "lane")}
    return pa.table(keys | {"inputs": inputs, "labels": labels})
