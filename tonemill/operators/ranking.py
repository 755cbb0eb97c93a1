"""Row numbering and ranking without moving a whole table or a large group into a single partition.

Global numbering range-partitions the rows, numbers each range in parallel, and offsets the numbers by the total size
of the preceding ranges. Only the range sizes are collected to the driver, and their count depends on the session's
parallelism, not on the data volume.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.cluster import materialize, get_shuffle_partitions, create_local_df

_RANGE_COL = "_range"
_OFFSET_COL = "_before"
_RANGES_PER_TASK = 16
_NUM_SALTS = 512


def with_position(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number. The ``order_by`` columns must form a unique key.

    ``rows`` is scanned twice, first to sample the range boundaries, but shuffled only once.
    """
    # The generated ID holds the partition ID in its upper bits and the row's index in the partition in the lower 33.
    index_in_range = F.monotonically_increasing_id() % 2**33
    ranged_df = _materialize_range_ids(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, index_in_range)
    )
    return (
        _with_range_offsets(ranged_df, F.lit(1))
        .withColumn(output_col, F.col(_OFFSET_COL) + F.col(output_col))
        .drop(_RANGE_COL, _OFFSET_COL)
    )


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value_col`` over all preceding rows. ``order_by`` must form a unique key."""
    running_window = (
        Window.partitionBy(_RANGE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranged_df = _materialize_range_ids(rows.repartitionByRange(*order_by))
    running_total = (
        F.col(_OFFSET_COL) + F.sum(value_col).over(running_window) - F.col(value_col)
    )
    return (
        _with_range_offsets(ranged_df, F.col(value_col))
        .withColumn(output_col, running_total)
        .drop(_RANGE_COL, _OFFSET_COL)
    )


def with_position_by_hash(
    rows: DataFrame,
    hash_fraction: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number in hash order.

    Hashes are uniformly distributed, so the range boundaries need no sampling and nothing has to be materialized.

    Args:
        hash_fraction: the hash scaled to the interval from 0 to 1. Must be non-decreasing in ``order_by`` order.
        within: low-cardinality, non-null grouping columns. Each group is numbered independently.
    """
    ranged_df = rows.withColumn(
        _RANGE_COL,
        F.floor(
            hash_fraction * _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*within, _RANGE_COL).orderBy(*order_by)
    )
    numbered_df = _with_range_offsets(ranged_df, F.lit(1), within).withColumn(
        output_col, F.col(_OFFSET_COL) + row_number - 1
    )
    return numbered_df.drop(_RANGE_COL, _OFFSET_COL)


def _materialize_range_ids(partitioned_df: DataFrame) -> DataFrame:
    """Add each row's range ID and materialize, so the sampled boundaries are fixed before range sizes are computed."""
    return materialize(partitioned_df.withColumn(_RANGE_COL, F.spark_partition_id()))


def _with_range_offsets(
    ranged_df: DataFrame, weight: Column, within: Sequence[str] = ()
) -> DataFrame:
    keys = [*within, _RANGE_COL]
    sizes_df = ranged_df.groupBy(keys).agg(F.sum(weight).alias(_OFFSET_COL))
    offsets, totals = [], Counter()
    for *group, range_id, size in sorted(sizes_df.collect()):
        offsets.append((*group, range_id, totals[tuple(group)]))
        totals[tuple(group)] += size
    joined_df = ranged_df.join(
        F.broadcast(create_local_df(ranged_df.sparkSession, offsets, sizes_df.schema)),
        keys,
    )
    return joined_df.select(*ranged_df.columns, _OFFSET_COL)


def top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit comes first, so the window processes at most ``n`` rows."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_group(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Groups are salted and reduced to the top ``n`` per salt first, so the final window processes a bounded number of
    rows regardless of group size or the number of input partitions.
    """
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
    for partition_cols in ([*within, "_salt"], within):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        salted_df = salted_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
    return salted_df.drop("_salt")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``order``. Unlike a window, this reduces hot keys before the shuffle."""
    non_key_struct = F.struct(*(name for name in rows.columns if name not in key))
    grouped_df = rows.groupBy(*key).agg(
        F.max_by(non_key_struct, order).alias("_last"), *aggregates
    )
    return grouped_df.select(
        ["_last.*" if name == "_last" else name for name in grouped_df.columns]
    )
