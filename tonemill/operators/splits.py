"""Deterministic shuffling, splitting and batching.

Rows are ordered by a hash of a seed and ``line_no``, so results do not depend on the cluster or the input row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import materialize
from tonemill.functions.labels import binary_label, is_labelled
from tonemill.operators.ranking import with_position_by_hash

SEED = 42
BATCH_SIZE = 128
SAMPLE_VAL_ROWS = 8_000
SAMPLE_TRAIN_ROWS = 25_000
VAL_SHARE = Fraction(SAMPLE_VAL_ROWS, SAMPLE_VAL_ROWS + SAMPLE_TRAIN_ROWS)

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3
_DIGEST_UPPER_BOUND = "g"


@dataclass(frozen=True)
class SplitPlan:
    """Configuration for splitting the shuffled corpus. Validation rows come first, then training rows.

    Attributes:
        val_rows: the number of validation rows. Defaults to 8/33 of the corpus.
        train_rows: the number of training rows. Defaults to all remaining rows.
    """

    seed: int = SEED
    val_rows: int | None = None
    train_rows: int | None = None


def label_posts(posts: DataFrame) -> DataFrame:
    """Drop posts with neutral or missing polarity and add a binary ``label`` column."""
    return posts.filter(is_labelled()).withColumn("label", binary_label())


def shuffle_key(seed: int = SEED) -> Column:
    """Return the hex digest used as the sort key of the shuffled corpus."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("line_no").cast("string")))


def with_shuffle_position(
    rows: DataFrame, seed: int = SEED, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number in shuffled order, either globally or per ``within`` group."""
    hash_fraction = F.conv(F.substring("_key", 1, 8), 16, 10).cast("double") / 16**8
    keyed_df = rows.withColumn("_key", shuffle_key(seed))
    return with_position_by_hash(
        keyed_df, hash_fraction, ["_key"], "position", within
    ).drop("_key")


def with_split(rows: DataFrame, plan: SplitPlan = SplitPlan()) -> DataFrame:
    """Add a ``split`` column (``val`` or ``train``) with exact split sizes. Rows in neither split are dropped.

    The rows are neither sorted nor shuffled between partitions. Split boundaries are found from histograms of key
    prefixes, and each row's key is then compared with them map-side.
    """
    key = shuffle_key(plan.seed)
    keys_df = rows.select(key.alias("key"))
    histogram = _prefix_histogram(keys_df, _DIGITS_PER_PASS)
    val_rows = (
        int(VAL_SHARE * sum(histogram.values()))
        if plan.val_rows is None
        else plan.val_rows
    )
    if plan.train_rows is not None:
        rows = rows.filter(key < _cut(keys_df, histogram, val_rows + plan.train_rows))
    return rows.withColumn(
        "split",
        F.when(key < _cut(keys_df, histogram, val_rows), "val").otherwise("train"),
    )


def _prefix_histogram(keys_df: DataFrame, prefix_length: int) -> dict[str, int]:
    return dict(
        sorted(keys_df.groupBy(F.substring("key", 1, prefix_length)).count().collect())
    )


def _cut(keys_df: DataFrame, histogram: dict[str, int], rank: int) -> str:
    """Find a boundary string with exactly ``rank`` keys below it. Each pass narrows the search by a factor of 4,096."""
    for prefix, bucket_size in histogram.items():
        if rank == 0 or (rank < bucket_size and len(prefix) == _DIGEST_DIGITS):
            return prefix
        if rank < bucket_size:
            bucket_df = keys_df.filter(F.col("key").startswith(prefix))
            if bucket_size <= 16**_DIGITS_PER_PASS:
                return _cut(
                    bucket_df, _prefix_histogram(bucket_df, _DIGEST_DIGITS), rank
                )
            bucket_df = materialize(bucket_df.hint("rebalance"))
            return _cut(
                bucket_df,
                _prefix_histogram(bucket_df, len(prefix) + _DIGITS_PER_PASS),
                rank,
            )
        rank -= bucket_size
    return _DIGEST_UPPER_BOUND


def three_way_split(
    corpus_df: DataFrame, held_out_df: DataFrame, plan: SplitPlan = SplitPlan()
) -> DataFrame:
    """Return ``line_no``, ``split``, ``label`` and ``tweet`` for labelled posts, with held-out posts as ``test``."""
    columns = ["line_no", "split", "label", "tweet"]
    test_df = label_posts(held_out_df).withColumn("split", F.lit("test"))
    return (
        with_split(label_posts(corpus_df), plan)
        .select(columns)
        .unionByName(test_df.select(columns))
    )


def with_batches(
    rows: DataFrame,
    epochs: Sequence[int],
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Repeat each row once per epoch and assign ``batch_no`` and ``slot``, reshuffling each split for every epoch."""
    exploded_df = rows.withColumn("epoch", F.explode(F.lit(list(epochs))))
    keyed_df = exploded_df.withColumn(
        "_key", F.xxhash64(F.lit(seed), "epoch", "line_no")
    )
    hash_fraction = F.col("_key") / 2.0**64 + 0.5
    numbered_df = with_position_by_hash(
        keyed_df,
        hash_fraction,
        ["_key", "line_no"],
        "_place",
        within=["epoch", "split"],
    )
    position = F.col("_place")
    batch_cols = {
        "batch_no": F.floor(position / batch_size),
        "slot": (position % batch_size).cast("int"),
    }
    return numbered_df.withColumns(batch_cols).drop("_key", "_place")
