"""Connected components: in memory for bounded graphs within a task, and distributed for graphs of any size."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import ScratchTable, materialize

_ENDPOINT_COLUMNS = ["left", "right"]
_MAX_BROADCAST_LABELS = 2**15


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node in its connected component."""
    labels = np.arange(size)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its component ``root`` for each node in the ``left``/``right`` edges, ignoring self-loops.

    The root is an arbitrary representative of the component. Each iteration assigns every node a pseudorandom priority,
    relabels it as the node with the lowest priority among itself and its neighbours, and merges nodes with the same
    label (local contraction; Lacki, Mirrokni and Wlodarczyk, 2018). This removes a constant fraction of the nodes, so
    the number of iterations is logarithmic in the size of the largest component. Partial aggregation handles skew from
    high-degree nodes, and no task has to hold a whole component.

    Intermediate results are written to files so that Spark knows their actual sizes. A checkpoint would retain the
    optimizer's size estimate, a product over all upstream joins, whose digit count would triple with every iteration
    until that single number exhausted driver memory.
    """
    edge_table, label_tables = _simplified(edges), []
    roots = edge_table.rows.toDF("node", "root")
    for iteration in count():
        edges = edge_table.rows
        if edges.isEmpty():
            break
        priorities = (
            F.struct(
                F.xxhash64(endpoint, F.lit(iteration)).alias("lot"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        min_endpoint = F.least(*priorities)
        candidates = edges.select(
            F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("old"),
            min_endpoint.alias("offer"),
        )
        label_tables.append(
            ScratchTable(
                candidates.groupBy("old").agg(
                    F.min_by("offer.name", "offer.lot").alias("new")
                )
            )
        )
        labels = _with_join_hint(label_tables[-1].rows)
        prev_edge_table = edge_table
        edge_table = _simplified(
            _relabel_nodes(_relabel_nodes(edges, "left", labels), "right", labels)
        )
        prev_edge_table.remove()
        roots = (
            _relabel_nodes(roots, "root", labels)
            if iteration
            else labels.toDF("node", "root")
        )
    roots = materialize(roots)
    for table in (edge_table, *label_tables):
        table.remove()
    return _with_join_hint(roots)


def _with_join_hint(names: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the label mapping has too many rows to broadcast.

    Spark decides to broadcast based on file size, but each hash table built on the driver is many times larger.
    """
    return (
        names if names.count() <= _MAX_BROADCAST_LABELS else names.hint("shuffle_merge")
    )


def _simplified(edges: DataFrame) -> ScratchTable:
    non_loop_edges = edges.filter(F.col("left") != F.col("right"))
    return ScratchTable(
        non_loop_edges.select(
            F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS)
        )
        .toDF(*_ENDPOINT_COLUMNS)
        .distinct()
    )


def _relabel_nodes(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    joined = rows.join(names.toDF(column, "new"), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(rows.columns)
