"""Tree aggregation of named, fixed-size totals, so no single process has to collect the results of many tasks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.arrays import to_numpy
from tonemill.cluster import BROADCAST_BYTES, limit

Totals = dict[str, np.ndarray]

_MESSAGE_SCHEMA = StructType().add("sender", "long").add("totals", "binary")
_MAX_FAN_IN = 64


def sum_totals(partial_totals: Iterable[Totals]) -> Totals:
    """Sum partial totals by name. The same inputs in the same order give bit-identical results."""
    totals = {}
    for partial in partial_totals:
        totals |= {name: totals.get(name, 0) + value for name, value in partial.items()}
    return totals


def tree_aggregate(
    df: DataFrame,
    num_partitions: int,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterable[Totals]],
    totals_bytes: int,
) -> Totals:
    """Apply ``map_func`` to each partition of ``df`` and sum the totals it yields using a tree reduction."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_totals(
            TaskContext.get().partitionId(), sum_totals(map_func(batches))
        )

    messages = df.mapInArrow(aggregate_partition, _MESSAGE_SCHEMA)
    fan_in = min(
        max(2 * limit(df.sparkSession, BROADCAST_BYTES) // totals_bytes, 2), _MAX_FAN_IN
    )
    while num_partitions > fan_in:
        groups = messages.withColumn(
            "group", F.floor(F.col("sender") / fan_in)
        ).groupBy("group")
        messages = groups.applyInArrow(_reduce_message_group, _MESSAGE_SCHEMA)
        num_partitions = math.ceil(num_partitions / fan_in)
    return _sum_messages(messages.toArrow())


def _serialize_totals(sender_id: int, totals: Totals) -> pa.RecordBatch:
    return pa.record_batch({"sender": [sender_id], "totals": [pickle.dumps(totals)]})


def _sum_messages(messages: pa.Table) -> Totals:
    sorted_indices = np.argsort(to_numpy(messages["sender"])).tolist()
    return sum_totals(
        pickle.loads(messages["totals"][index].as_buffer()) for index in sorted_indices
    )


def _reduce_message_group(messages: pa.Table) -> pa.Table:
    return pa.table(
        _serialize_totals(messages["group"][0].as_py(), _sum_messages(messages))
    )
