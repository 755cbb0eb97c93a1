"""Exact Jaccard similarity self-join on word shingles, and the connected components of the matching documents.

1. Texts are first deduplicated by a hash of their normalized words (the ``wording`` column), so exact duplicates add
   no cost to the join.
2. Shingle frequencies are counted over the distinct texts, and each set is sorted from rarest to most frequent.
   Shingles that occur once are only counted. A set with too many of them cannot reach the threshold and is pruned.
3. The remaining sets are joined block by block using prefix trees; see :mod:`tonemill.llm.set_blocks`.

Buckets and candidate lists are never truncated. Shingles are compared by 56-bit hashes, and texts by 128-bit hashes.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tonemill.cluster import materialize
from tonemill.llm import counting, tasks
from tonemill.llm.hot_keys import salted_join
from tonemill.llm.set_blocks import join_sets
from tonemill.llm.set_trie import prefix_lengths
from tonemill.llm.words import WORD_PATTERN, Words, mix_hashes

_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
_SHINGLE_SETS_SCHEMA = (
    "wording binary, copies bigint, n_shingles bigint, anchor bigint, shared binary"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``, read as an exact decimal.

    A shingle is ``width`` consecutive words, with A-Z lower-cased. A text with fewer words forms a single shingle.
    A null or wordless text has an empty set and matches nothing, not even other empty texts. Texts are never
    truncated. Only ``doc_id`` and ``text`` are read, and empty input produces empty output.

    Attributes:
        block_sets: maximum number of sets per prefix tree. Bounds memory use and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_sets: int = 512

    def __post_init__(self):
        if self.width < 1 or self.block_sets < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width and the block size must be positive, and the threshold above 0 and at most 1."
            )

    def groups(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (other rows matched) for each row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component. Duplicate rows are all returned
        and match each other. A row with a null ID takes part in the join, but its ID is ignored for ``component_id``.

        Args:
            count_links: whether to compute ``n_links``. The cost is quadratic in the size of a near-duplicate cluster.
        """
        rows = _with_row_ids(docs)
        text_stats = self._wordings(docs, rows, count_links)
        row_count = rows.count()
        components = text_stats.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.sum("n_rows").alias("n_rows")
        )
        nonempty_df = salted_join(
            salted_join(rows, text_stats.drop("first_id"), "wording", row_count),
            components,
            "root",
            row_count,
        )
        zero = F.lit(0).cast("bigint")
        empty_text_df = rows.filter(F.col("wording").isNull()).select(
            "doc_id", zero, "doc_id", zero
        )
        result = nonempty_df.select(
            "doc_id", "n_shingles", "component_id", "n_links"
        ).union(empty_text_df)
        return result if count_links else result.drop("n_links")

    def keep_one_of_each_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest ID in each component, with all its columns.

        Exactly one row per component is kept, even if that ID is duplicated or all IDs are null. Rows without words
        are always kept.
        """
        text_stats = self._wordings(docs, _with_row_ids(docs), count_links=False)
        join_key = tasks.unique_column_name(docs, "key")
        first_doc = F.min(
            F.struct(
                F.col("first_id").isNull(), F.col("first_id").alias("doc_id"), "wording"
            )
        )
        representatives = text_stats.groupBy("root").agg(first_doc.alias("first"))
        text_hash = F.arrow_udf(_hash_normalized_texts, "binary")("text").alias(
            "wording"
        )
        keyed_df = docs.withColumn(
            join_key,
            F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash),
        )
        matched_df = keyed_df.join(
            representatives.select(
                F.struct("first.doc_id", "first.wording").alias(join_key)
            ),
            join_key,
            "left_semi",
        )
        return (
            matched_df.dropDuplicates([join_key])
            .drop(join_key)
            .union(docs.filter(~F.coalesce("text", F.lit("")).rlike(WORD_PATTERN)))
        )

    def _wordings(
        self, docs: DataFrame, rows: DataFrame, count_links: bool
    ) -> DataFrame:
        """Return ``first_id``, ``n_rows``, ``n_shingles``, ``n_links`` and the component ``root`` per ``wording``."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        shingle_sets = materialize(self._ordered_sets(docs, threshold))
        parts = [
            shingle_sets.select(
                "wording", "n_shingles", (F.col("copies") - 1).alias("links")
            ),
            join_sets(
                shingle_sets.filter(F.col("anchor").isNotNull()),
                threshold,
                self.block_sets,
                count_links,
            ),
            rows.filter(F.col("wording").isNotNull()),
        ]
        grouped = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parts
        ).groupBy("wording")
        return materialize(
            grouped.agg(
                F.min("doc_id").alias("first_id"),
                F.count("row_no").alias("n_rows"),
                F.max("n_shingles").alias("n_shingles"),
                F.sum("links").alias("n_links"),
                F.coalesce(
                    F.max("root").cast("string").cast("binary"), "wording"
                ).alias("root"),
            )
        )

    def _ordered_sets(self, docs: DataFrame, threshold: Fraction) -> DataFrame:
        texts = docs.select("text")
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = tasks.group_count(text_bytes, tasks.BLOCK_BYTES, parallelism)
        buckets = tasks.group_count(text_bytes, _TEXT_BYTES_PER_BUCKET, parallelism)
        deduplicated = tasks.map_batches(
            texts, _deduplicate_partition, "wording binary, copies bigint, text string"
        )
        partitioned = tasks.dealt(
            deduplicated.withColumn("block", tasks.hash_bucket(n_blocks, "wording")),
            "block",
            n_blocks,
        )
        # Texts with the same normalized hash have the same shingle set, so any one of them can be used.
        agg_exprs = [
            F.sum("copies").alias("copies"),
            F.first("text", ignorenulls=True).alias("text"),
        ]
        blocks = partitioned.groupBy("block", "wording").agg(*agg_exprs)
        partial_counts = tasks.map_groups(
            blocks,
            "block",
            partial(_emit_shingle_counts, self.width, buckets),
            counting.PARTIAL_COUNTS_SCHEMA,
        )
        total_counts = tasks.dealt(
            counting.total_counts(partial_counts, buckets, np.uint32, np.uint32),
            "block",
            n_blocks,
        )
        return tasks.map_cogroups(
            blocks,
            total_counts,
            "block",
            partial(_sort_shingles_by_frequency, self.width, threshold),
            _SHINGLE_SETS_SCHEMA,
        )


def _hash_normalized_texts(texts: pa.Array) -> pa.Array:
    """Hash each text's lower-cased words, or return null if it has none. Lower-casing and splitting are ASCII-only."""
    normalized = (
        b" ".join(text.as_py().lower().split())
        for text in texts.fill_null("").cast(pa.large_binary())
    )
    return pa.array(
        [xxh3_128_digest(words) if words else None for words in normalized], pa.binary()
    )


def _with_row_ids(docs: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            (batch["doc_id"], _hash_normalized_texts(batch["text"]))
            for batch in batches
        )

    rows = tasks.map_batches(
        tasks.select_id_and_text(docs), hash_batches, "doc_id bigint, wording binary"
    )
    return materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Yield the first text for each normalized hash in a partition, then the counts of the dropped duplicates."""
    counts = Counter()
    for batch in tasks.rebatch_by_bytes(batches):
        text_hashes = _hash_normalized_texts(batch["text"])
        is_first = []
        for text_hash in text_hashes.to_pylist():
            counts[text_hash] += text_hash is not None
            is_first.append(counts[text_hash] == 1)
        yield text_hashes.filter(is_first), [1] * sum(is_first), batch["text"].filter(
            is_first
        )
    duplicate_counts = {
        text_hash: count - 1 for text_hash, count in counts.items() if count > 1
    }
    yield list(duplicate_counts), list(duplicate_counts.values()), [None] * len(
        duplicate_counts
    )


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, and its distinct (row index, shingle index) pairs as two arrays."""
    shingles, row_indices = Words.of(pc.ascii_lower(block["text"])).shingles(width)
    keys, key_indices = np.unique(shingles, return_inverse=True)
    pairs = tasks.distinct(row_indices << 32 | key_indices)
    return keys, pairs >> 32, pairs & (2**32 - 1)


def _emit_shingle_counts(width: int, buckets: int, block: pa.Table) -> tasks.Columns:
    """Emit a block's partial shingle counts by bucket.

    32-bit hashes are enough here: a collision inflates a shingle's frequency, which can cost time but loses no match.
    """
    keys, _, key_indices = _build_shingle_sets(block, width)
    return counting.parcels(
        block["block"][0].as_py(), keys, np.bincount(key_indices), buckets, np.uint32
    )


def _sort_shingles_by_frequency(
    width: int, threshold: Fraction, block: pa.Table, answers: pa.Table
) -> tasks.Columns:
    (keys, row_indices, key_indices), frequencies = _build_shingle_sets(
        block, width
    ), counting.received(answers, np.uint32)
    # Pack the log frequency into the top byte, so sorting by value gives the same rarest-first order in every block.
    sort_keys = (7 * np.log2(frequencies)).astype(np.uint64) << 56 | keys >> 8
    is_shared = frequencies[key_indices] > 1
    set_sizes = np.bincount(row_indices)
    shared_counts = np.bincount(row_indices[is_shared], minlength=len(block))
    elements = sort_keys[key_indices[is_shared]]
    offsets = tasks.lengths_to_offsets(shared_counts)
    anchors = [None] * len(set_sizes)
    shared = [None] * len(set_sizes)
    for row in np.flatnonzero(prefix_lengths(shared_counts, set_sizes, threshold)):
        sorted_shingles = np.sort(elements[offsets[row] : offsets[row + 1]])
        # Near-duplicates usually have the same MinHash over their mid-frequency shingles.
        mid_frequency = sorted_shingles[
            len(sorted_shingles) // 8 : len(sorted_shingles) // 2 + 1
        ]
        anchors[row], shared[row] = (
            int(mix_hashes(mid_frequency).min() >> 1),
            sorted_shingles.tobytes(),
        )
    return block["wording"], block["copies"], set_sizes, anchors, shared
