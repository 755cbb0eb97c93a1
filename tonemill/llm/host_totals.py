"""Host-level aggregation for jobs that split a host's pages into groups of bounded size.

Aggregation runs in steps. In each step a group emits a partial value per key, and in the next it receives the totals
across all groups of the host. Partial aggregates are shuffled as one packed request row per bucket. A host has as many
buckets as groups, so a bucket is about the size of one group's partial aggregate. State that a group needs in the next
step is carried in an extra row without keys.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.llm import counting, gap_codes, tasks

_GROUP = ["host", "group"]
_BUCKET = ["host", "bucket"]
_REQUEST_SCHEMA = (
    "host string, group int, bucket int, keys binary, counts binary, notes binary"
)
_RESPONSE_SCHEMA = "host string, group int, bucket int, answers binary, notes binary"
# The mean gap between a group's fingerprints is the largest encodable gap divided by this value.
_GAP_RANGE_DIVISOR = 8


class PartialAggregate(NamedTuple):
    """Sorted 64-bit ``keys``, one value per key, and the state (``notes``) passed to the group's next step."""

    keys: np.ndarray
    values: np.ndarray
    notes: Any


class AggregationStep(NamedTuple):
    """A step that computes a partial aggregate per group (``report``) and reduces it by key (``combine``).

    Values are serialized as ``dtype`` in both requests and responses.
    """

    report: Callable[..., PartialAggregate]
    combine: np.ufunc
    dtype: type

    def parcels(self, keys: np.ndarray, values: np.ndarray, num_groups: int) -> tuple:
        """Return a group's request buckets, keys and counts, plus the metadata needed to decode the responses."""
        return (
            *counting.parcels(0, keys, values, num_groups, np.uint64, self.dtype)[1:],
            None,
        )

    def answers(self, bucket: pa.Table) -> Sequence[bytes]:
        keys = counting.unpack_arrays(bucket["keys"], np.uint64)
        values = counting.unpack_arrays(bucket["counts"], self.dtype)
        totals = combine_by_key(self.combine, keys, values).astype(self.dtype)
        return counting.build_responses(
            bucket.rename_columns({"group": "block"}), np.uint64, totals
        )[-1]

    def received(self, answers: pa.Table, _: None) -> np.ndarray:
        return counting.received(answers, self.dtype)


class SharedKeyFilter(NamedTuple):
    """A step that filters out keys found in only one group, at a cost of two or three bytes per key.

    Each group sends short, delta-encoded fingerprints of its keys and receives a bitmap of those that collide. The keys
    returned by ``report`` need not be sorted. Its ``values`` is a single number, identical in all groups: the
    approximate maximum key count of any group. The next step receives a function that tests, for those same keys,
    whether each may occur in another group. The false positive rate is at most about 1/32, with no false negatives.
    """

    report: Callable[..., PartialAggregate]

    def parcels(self, keys: np.ndarray, max_keys: int, num_groups: int) -> tuple:
        width = 1 + -(-num_groups.bit_length() // 8)
        bucket_range = max_keys * 256**width // (_GAP_RANGE_DIVISOR * num_groups) + 1
        buckets, fingerprints = np.divmod(
            tasks.distinct(keys % (bucket_range * num_groups)).astype(np.int64),
            bucket_range,
        )
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        offsets = np.append(starts, len(fingerprints))
        widths = pa.array([bytes([width])] * len(starts), pa.large_binary())
        return (
            buckets[starts],
            gap_codes.encode_gaps(fingerprints, offsets, width),
            widths,
            (bucket_range * num_groups, np.diff(offsets)),
        )

    def answers(self, bucket: pa.Table) -> Sequence[bytes]:
        width = int(counting.unpack_arrays(bucket["counts"], np.uint8).max(initial=1))
        fingerprints, offsets = gap_codes.decode_gaps(bucket["keys"], width)
        collides = combine_by_key(np.add, fingerprints, np.ones(len(fingerprints))) > 1
        return [
            np.packbits(flags).tobytes() for flags in np.split(collides, offsets[1:-1])
        ]

    def received(
        self, answers: pa.Table, metadata: tuple[int, np.ndarray]
    ) -> Callable[[np.ndarray], np.ndarray]:
        modulus, sizes = metadata
        padding = np.repeat(tasks.lengths_to_offsets(-sizes % 8)[:-1], sizes)
        collides = (
            np.unpackbits(counting.received(answers, np.uint8))[
                np.arange(len(padding)) + padding
            ]
            > 0
        )
        return lambda keys: collides[np.unique(keys % modulus, return_inverse=True)[1]]


def run_aggregation_steps(
    rows: DataFrame,
    num_partitions: int,
    read: Callable[[pa.Table], Any],
    steps: Sequence[AggregationStep | SharedKeyFilter],
    finalize: Callable,
    schema: str,
) -> DataFrame:
    """Run ``steps`` in order and return the output of ``finalize`` for each ``host`` and ``group``.

    The ``groups`` column holds the host's group count. The first step receives the group as loaded by ``read``. Later
    steps and ``finalize`` also receive the previous step's state and the host-level totals for its keys. The input
    rows are shuffled once, and every step reuses that shuffle.
    """
    grouped_df = rows.repartition(num_partitions, *_GROUP)
    responses_df = None
    for step, prev_step in zip(steps, [None, *steps]):
        if prev_step is None:
            requests_df = tasks.map_groups(
                grouped_df,
                _GROUP,
                partial(_build_requests, read, step, None),
                _REQUEST_SCHEMA,
            )
        else:
            requests_df = tasks.map_cogroups(
                grouped_df,
                responses_df,
                _GROUP,
                partial(_build_requests, read, step, prev_step),
                _REQUEST_SCHEMA,
            )
        responses_df = tasks.map_groups(
            requests_df.repartition(num_partitions, *_BUCKET),
            _BUCKET,
            partial(_answer_requests, step),
            _RESPONSE_SCHEMA,
        )
        responses_df = responses_df.repartition(num_partitions, *_GROUP)
    return tasks.map_cogroups(
        grouped_df,
        responses_df,
        _GROUP,
        lambda group_rows, responses: finalize(
            read(group_rows), *_decode_responses(steps[-1], responses)
        ),
        schema,
    )


def combine_by_key(
    combine: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reduce ``values`` by key with ``combine`` and return the aggregate for each element of ``keys``."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    totals = np.empty(len(keys), np.int64)
    totals[order] = combine.reduceat(
        values[order].astype(np.int64), np.flatnonzero(is_first)
    )[np.cumsum(is_first) - 1]
    return totals


def _build_requests(
    read: Callable,
    step: AggregationStep | SharedKeyFilter,
    before: AggregationStep | SharedKeyFilter | None,
    rows: pa.Table,
    answers: pa.Table | None = None,
) -> tasks.Columns:
    keys, values, state = step.report(
        read(rows), *(_decode_responses(before, answers) if before else ())
    )
    host, group, num_groups = (rows[name][0].as_py() for name in (*_GROUP, "groups"))
    buckets, *packed, metadata = step.parcels(keys, values, num_groups)
    num_rows = len(buckets) + 1
    empty_payload = pa.array([b""], pa.large_binary())
    packed = [pa.concat_arrays([column, empty_payload]) for column in packed]
    state_column = [None] * len(buckets) + [tasks.frozen((state, metadata))]
    return (
        [host] * num_rows,
        [group] * num_rows,
        [*buckets, group],
        *packed,
        state_column,
    )


def _answer_requests(
    step: AggregationStep | SharedKeyFilter, bucket: pa.Table
) -> tasks.Columns:
    return (
        bucket["host"],
        bucket["group"],
        bucket["bucket"],
        step.answers(bucket),
        bucket["notes"],
    )


def _decode_responses(
    step: AggregationStep | SharedKeyFilter, answers: pa.Table
) -> tuple[Any, Any]:
    state, metadata = tasks.thawed(answers["notes"].drop_null()[0].as_py())
    return state, step.received(answers, metadata)
