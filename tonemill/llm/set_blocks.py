"""Similarity self-join of ordered sets, using prefix trees over size-bounded blocks.

Sets are partitioned into blocks so that similar sets tend to be colocated, and each block is self-joined. A set then
probes another block's tree only if their prefixes share an element, which holds for every similar pair. Each tree emits
match counts and edges between *nodes*, the connected components within a block. It never emits individual set pairs.

Counting matches in a large cluster of near-duplicates requires a probe for every pair of its blocks, but finding
connected components does not. When only the components are needed, each block of a large cluster first probes its
predecessor. A second pass then shuffles only the sets that are outside the cluster's largest component.
"""

import pickle
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonemill.cluster import materialize, get_shuffle_partitions
from tonemill.llm import tasks
from tonemill.llm.components import connected_components, local_components
from tonemill.llm.set_trie import OrderedSets, SetTrie

_BLOCK_SHINGLES = 2**18
_FULL_BLOCKS_IN_A_CROWD = 24
_BLOCKS_SCHEMA = (
    "block bigint, content binary, prefixes array<struct<shingle bigint, node bigint>>, "
    "members array<struct<wording binary, node bigint, links bigint>>"
)
_MATCHES_SCHEMA = "edges array<struct<left bigint, right bigint>>, gains array<struct<wording binary, links bigint>>"


def join_sets(
    sets: DataFrame, threshold: Fraction, block_sets: int, count_links: bool
) -> DataFrame:
    """Self-join ``sets`` on Jaccard similarity, returning one or more ``wording``, ``root``, ``links`` rows per set.

    One row per set has the ``root`` that identifies its connected component. With ``count_links``, a set's ``links``
    values sum to the total ``copies`` of all other sets similar to it.

    Args:
        sets: has columns ``wording``, ``copies``, ``n_shingles``, ``anchor`` (a blocking key that similar sets tend to
            share) and ``shared`` (the set's ordered elements, as bytes).
    """
    sort_keys = ["anchor", "wording"]
    sorted_sets = sets.repartitionByRange(
        get_shuffle_partitions(sets.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = materialize(
        tasks.map_batches(
            sorted_sets,
            partial(_join_within_blocks, threshold, block_sets),
            _BLOCKS_SCHEMA,
        )
    )
    shingle = F.explode(F.array_distinct("prefixes.shingle")).alias("shingle")
    postings = blocks.select("block", F.size("members").alias("sets"), shingle)
    candidate_counts = postings.groupBy("shingle").agg(F.sum("sets").alias("sets"))
    if (
        count_links
        or candidate_counts.filter(
            F.col("sets") > _FULL_BLOCKS_IN_A_CROWD * block_sets
        ).isEmpty()
    ):
        matches = _visit(blocks, _all_pairs_requests(postings), threshold)
    else:
        matches = _visit(blocks, _predecessor_requests(postings), threshold)
        prefixes_with_roots = _with_component_roots(
            blocks.select("block", F.inline("prefixes")), matches
        )
        matches = matches.union(
            _visit(blocks, _cross_component_requests(prefixes_with_roots), threshold)
        )
    members = _with_component_roots(blocks.select(F.inline("members")), matches).drop(
        "node"
    )
    return members.unionByName(
        matches.select(F.inline("gains")), allowMissingColumns=True
    )


def _with_component_roots(rows: DataFrame, matches: DataFrame) -> DataFrame:
    roots = connected_components(matches.select(F.inline("edges")))
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _all_pairs_requests(postings: DataFrame) -> DataFrame:
    pairs = postings.join(
        postings.select("shingle", F.col("block").alias("host")), "shingle"
    ).filter("block != host")
    # Pick the probe side of each block pair by hash, to balance the load across the blocks of a large group.
    lower_is_probe = (
        tasks.hash_bucket(2, F.least("block", "host"), F.greatest("block", "host")) == 0
    )
    requests = pairs.filter((F.col("block") < F.col("host")) == lower_is_probe)
    return requests.groupBy("block", "host").agg(
        F.collect_list("shingle").alias("shingles")
    )


def _predecessor_requests(postings: DataFrame) -> DataFrame:
    requests = postings.withColumn(
        "host", F.lag("block").over(Window.partitionBy("shingle").orderBy("block"))
    )
    return (
        requests.dropna()
        .groupBy("block", "host")
        .agg(F.collect_list("shingle").alias("shingles"))
    )


def _cross_component_requests(prefixes: DataFrame) -> DataFrame:
    """Build probe requests for the nodes outside each prefix shingle's largest component.

    This misses no pairs: if two sets in different components share a prefix shingle, at least one is outside that
    shingle's largest component.
    """
    sizes = prefixes.groupBy("shingle", "root").count()
    largest = sizes.groupBy("shingle").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    postings = prefixes.join(largest, "shingle").groupBy("shingle", "block")
    postings = postings.agg(
        F.collect_set(F.when(F.col("root") != F.col("largest"), F.col("node"))).alias(
            "nodes"
        ),
        F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_group"),
    )
    hosts = postings.select(
        "shingle",
        F.col("block").alias("host"),
        F.col("only_group").alias("hosting_group"),
    )
    is_connected = (F.col("only_group") == F.col("hosting_group")).eqNullSafe(True)
    requests = (
        postings.filter(F.size("nodes") > 0)
        .join(hosts, "shingle")
        .filter("block != host")
        .filter(~is_connected)
    )
    return requests.groupBy("block", "host").agg(
        F.collect_list("shingle").alias("shingles"),
        F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"),
    )


class _Block(NamedTuple):
    """A block of sets with their ``wording`` keys and copy counts. Sets connected within the block share a node id."""

    sets: OrderedSets
    wordings: np.ndarray
    copies: np.ndarray
    nodes: np.ndarray

    def take(self, indices: np.ndarray) -> "_Block":
        return _Block(*(field.take(indices) for field in self))


def _join_within_blocks(
    threshold: Fraction, block_sets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    first_node = TaskContext.get().partitionId() << 33
    for rows in _split_into_blocks(block_sets, tasks.iter_rows(batches)):
        wordings, copies, sizes, _, shared = zip(*(row.values() for row in rows))
        sets = OrderedSets(
            [np.frombuffer(elements, np.uint64) for elements in shared], np.array(sizes)
        )
        is_similar = SetTrie(sets).similar(sets, threshold)
        np.fill_diagonal(is_similar, False)
        nodes = first_node + local_components(len(rows), *np.nonzero(is_similar))
        block = _Block(sets, np.array(wordings, object), np.array(copies), nodes)
        members = list(
            zip(wordings, nodes.tolist(), (is_similar @ block.copies).tolist())
        )
        elements, set_indices = sets.prefixes(threshold)
        prefixes = _distinct_structs(
            shingle=elements.view(np.int64), node=nodes[set_indices]
        )
        yield [first_node], [pickle.dumps(block)], prefixes, [members]
        first_node += len(rows)


def _split_into_blocks(block_sets: int, rows: Iterator[dict]) -> Iterator[list[dict]]:
    block, n_shingles = [], 0
    for row in rows:
        if block and (
            len(block) == block_sets or n_shingles + row["n_shingles"] > _BLOCK_SHINGLES
        ):
            yield block
            block, n_shingles = [], 0
        block.append(row)
        n_shingles += row["n_shingles"]
    if block:
        yield block


def _visit(blocks: DataFrame, calls: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the probe requests in ``calls`` and return the matches.

    Each request probes its ``host`` block with the sets from ``block`` whose prefix contains one of its ``shingles``,
    restricted to ``nodes`` if given.
    """
    probes = _process_block_messages(
        blocks,
        calls,
        partial(_emit_probe_sets, threshold),
        "block bigint, visitors binary",
    )
    return materialize(
        _process_block_messages(
            blocks, probes, partial(_match_probe_sets, threshold), _MATCHES_SCHEMA
        )
    )


def _process_block_messages(
    blocks: DataFrame,
    messages: DataFrame,
    handler: Callable[[_Block, Iterator[dict]], Iterator[tasks.Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``handler`` to each block and its messages, which are streamed so they need not fit in memory."""
    combined = blocks.select("block", "content").unionByName(
        messages, allowMissingColumns=True
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )

    def dispatch(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for _, rows in groupby(tasks.iter_rows(batches), key=lambda row: row["block"]):
            content = next(rows)["content"]
            if first_message := next(rows, None):
                yield from handler(pickle.loads(content), chain([first_message], rows))

    return tasks.map_batches(
        partitioned.sortWithinPartitions("block", F.col("content").isNull()),
        dispatch,
        schema,
    )


def _emit_probe_sets(
    threshold: Fraction, block: _Block, calls: Iterator[dict]
) -> Iterator[tasks.Columns]:
    elements, set_indices = block.sets.prefixes(threshold)
    for request in calls:
        probe_indices = np.unique(
            set_indices[np.isin(elements.view(np.int64), request["shingles"])]
        )
        if request.get("nodes"):
            probe_indices = probe_indices[
                np.isin(block.nodes[probe_indices], request["nodes"])
            ]
        yield [request["host"]], [pickle.dumps(block.take(probe_indices))]


def _match_probe_sets(
    threshold: Fraction, host: _Block, visits: Iterator[dict]
) -> Iterator[tasks.Columns]:
    trie = SetTrie(host.sets)
    for message in visits:
        probe = pickle.loads(message["visitors"])
        is_similar = trie.similar(probe.sets, threshold)
        host_indices, probe_indices = np.nonzero(is_similar)
        if len(host_indices):
            edges = _distinct_structs(
                left=host.nodes[host_indices], right=probe.nodes[probe_indices]
            )
            link_counts = chain(
                zip(host.wordings, is_similar @ probe.copies),
                zip(probe.wordings, host.copies @ is_similar),
            )
            yield edges, [
                [(wording, int(links)) for wording, links in link_counts if links]
            ]


def _distinct_structs(**columns: np.ndarray) -> pa.ListArray:
    """Deduplicate the rows of ``columns`` and return them as a single list of structs."""
    rows = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
    return pa.ListArray.from_arrays(
        [0, len(rows)], rows.to_struct_array().combine_chunks()
    )
