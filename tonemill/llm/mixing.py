"""Weighted mixing of corpus sources, interleaved so that any contiguous range of the schedule is well mixed.

Each source is shuffled once per epoch, and its word stream is split into fixed-size blocks up to its target. The
schedule is a sequence of slots. Slot ``i`` is assigned to a source by looking up the ``i``-th van der Corput point in
the cumulative targets, and a source's ``n``-th slot receives its ``n``-th block. The first ``2**m`` points are exactly
the multiples of ``2**-m``, so every source gets as many slots as it has blocks. The remaining slots are unused.

Only ids and sizes are shuffled. All numbering uses ranges and prefix sums, so no task processes an entire source.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import materialize, create_local_df
from tonemill.llm.tasks import lengths_to_offsets, unique_column_name
from tonemill.llm.words import WORD_PATTERN
from tonemill.operators.ranking import with_position, with_running_total

MAX_SOURCES = 1_000_000

_SOURCES_SCHEMA = (
    "name string, source_no int, source_size bigint, target double, quota bigint, passes int, "
    "words_before bigint, blocks_before bigint"
)


class Mixture(NamedTuple):
    """A sampling plan for a mix of sources.

    Attributes:
        documents: one row per input row, keyed by ``row_no``.
        schedule: the slot assignments. Each row places ``words`` words of a document (``row_no``, ``doc_id``),
            starting at ``first_word``, at ``offset`` within ``slot``. ``epoch`` is the pass over its ``source``.
    """

    documents: DataFrame
    schedule: DataFrame

    def shares(self, with_slots: bool = False) -> DataFrame:
        """Return each document's sampled word count, ``taken``.

        The other columns are ``doc_id``, ``size``, ``source_size``, the source's ``target`` and ``source``.

        Args:
            with_slots: add ``first_slot``, the first slot containing the document, or null if it is never scheduled.
        """
        usage = self.schedule.groupBy("row_no").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.documents.join(usage, "row_no", "left").fillna(0, "taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            *["first_slot"] * with_slots,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` in full, once per epoch that samples at least half of its words."""
        join_key = unique_column_name(docs, "content")
        epoch_words = self.schedule.groupBy("row_no", "epoch").agg(
            F.sum("words").alias("words")
        )
        sampled = epoch_words.join(self.documents, "row_no").filter(
            2 * F.col("words") >= F.col("size")
        )
        deduped = docs.withColumn(
            join_key,
            F.struct(_content_key().alias("content"), _hash_extra_columns(docs)),
        ).dropDuplicates([join_key])
        return deduped.join(
            sampled.select(F.struct("content", "extras").alias(join_key)), join_key
        ).drop(join_key)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_passes: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``volume`` times the word count of ``docs``, allocated across sources by weight.

    Each source's target is capped at ``max_passes`` times its size, and the excess is redistributed to the others.
    Targets are rounded to whole words, so the last document in a source's stream may be truncated.

    Null is treated as a separate source. Null or empty text has size 0 and is never sampled. Every row counts as a
    document, including duplicates and rows with a null id, and long documents span multiple slots. Empty input gives
    an empty mix. Ties on ``doc_id``, ``source`` and ``text`` are broken by a hash of the remaining columns, so the
    result depends only on the rows and ``seed``.

    Args:
        weights: a mapping from source name to weight, where missing sources get 0, or a sequence that is cycled over
            the sources in code point order, nulls last. Inputs with more than ``MAX_SOURCES`` sources are rejected.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col("doc_id").cast("bigint"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("bigint")
            .alias("size"),
            _content_key().alias("content"),
            _hash_extra_columns(docs),
        )
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    weight_iter = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = compute_capped_targets(
        sizes, [weight for _, weight in zip(names, weight_iter)], volume, max_passes
    )
    quotas = [
        min(round(target), math.floor(max_passes * size))
        for target, size in zip(targets, sizes)
    ]
    passes = [-(-quota // max(size, 1)) for quota, size in zip(quotas, sizes)]
    words_before = lengths_to_offsets(
        [count * size for count, size in zip(passes, sizes)]
    )
    blocks_before = lengths_to_offsets([-(-quota // block_words) for quota in quotas])
    source_rows = zip(
        names,
        range(len(names)),
        sizes,
        targets,
        quotas,
        passes,
        words_before,
        blocks_before,
    )
    sources = F.broadcast(create_local_df(spark, list(source_rows), _SOURCES_SCHEMA))
    documents = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
    schedule = (
        _assign_slots(spark, blocks_before)
        .join(_blocks(documents, block_words, seed), "block")
        .drop("block")
    )
    return Mixture(documents, schedule)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_passes: float
) -> list[float]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over ``max_passes`` times a size."""
    if len(weights) != len(sizes) or min([*weights, volume, max_passes]) < 0:
        raise ValueError(
            "Every source needs a weight, and weights, volume and passes must not be negative."
        )
    weights, targets = list(map(Fraction, weights)), [0.0] * len(sizes)
    words_left = Fraction(volume) * sum(sizes)
    weight_left = sum(weights)
    # Process sources in the order they reach their cap, so a single pass is enough.
    for idx in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        target = min(
            words_left * weights[idx] / weight_left, Fraction(max_passes) * sizes[idx]
        )
        targets[idx], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - weights[idx],
        )
    return targets


def van_der_corput(slots: Column, bits: int) -> Column:
    """Return each slot's base-2 van der Corput point scaled by ``2**bits``, i.e. its bit reversal."""
    return sum(
        (
            F.shiftleft(F.shiftright(slots, bit) % 2, bits - 1 - bit)
            for bit in range(bits)
        ),
        F.lit(0),
    )


def _content_key() -> Column:
    """Build a position-independent row key. The literal prevents a null source from colliding with a null text."""
    digest = F.xxhash64("source", F.lit(0), "text")
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    )


def _hash_extra_columns(docs: DataFrame) -> Column:
    """Hash the remaining columns. JSON encoding distinguishes which column is null and makes maps hashable."""
    extra_cols = (
        f"`{name.replace('`', '``')}`"
        for name in docs.drop("doc_id", "source", "text").columns
    )
    return F.xxhash64(F.to_json(F.struct(F.lit(0), *extra_cols))).alias("extras")


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources. Group them into coarser ones first."
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    return [name for name, _ in totals], [size for _, size in totals]


def _assign_slots(spark: SparkSession, blocks_before: np.ndarray) -> DataFrame:
    """Map each used ``slot`` to its ``block``. Blocks are numbered by source, and slots are ranked the same way."""
    num_blocks = int(blocks_before[-1])
    bits = max(num_blocks - 1, 1).bit_length()

    @F.arrow_udf("bigint")
    def lookup_source(points: pa.Array) -> pa.Array:
        return pa.array(blocks_before.searchsorted(points.to_numpy(), side="right") - 1)

    points = spark.range(2**bits).select(
        F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
    )
    used_slots = points.filter(F.col("point") < num_blocks).select(
        "slot", lookup_source("point").alias("source_no")
    )
    return with_position(used_slots, ["source_no", "slot"], "block").drop("source_no")


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled word stream into blocks and return the document spans in each ``block``."""
    eligible = documents.filter((F.col("size") > 0) & (F.col("passes") > 0))
    doc_epochs = eligible.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - 1))
    )
    shuffled = doc_epochs.withColumn(
        "lot", F.xxhash64("content", "epoch", F.lit(seed))
    ).drop("content", "name", "target")
    streams = with_running_total(
        shuffled, ["source_no", "epoch", "lot", "extras", "row_no"], "size", "place"
    )

    start = F.col("place") - F.col("words_before")
    spans = streams.withColumns(
        {"start": start, "stop": F.least(start + F.col("size"), "quota")}
    ).filter("start < stop")
    block_range = F.sequence(
        F.expr(f"start div {block_words:d}"), F.expr(f"(stop - 1) div {block_words:d}")
    )
    block_start = F.col("block_no") * block_words
    overlap_start = F.greatest("start", block_start)
    return spans.withColumn("block_no", F.explode(block_range)).select(
        (F.col("blocks_before") + F.col("block_no")).alias("block"),
        (overlap_start - block_start).alias("offset"),
        (F.least("stop", block_start + block_words) - overlap_start).alias("words"),
        (overlap_start - F.col("start")).alias("first_word"),
        "row_no",
        "doc_id",
        "source",
        "epoch",
    )
