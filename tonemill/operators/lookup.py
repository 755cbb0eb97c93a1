"""Scalable lookup of post tokens in a word table.

Joining each token to its 800-byte vector and regrouping by post would shuffle about 150 times the size of the text,
and the most frequent words would cause severe skew. Instead, the word values are sent to the posts:

1. If the table's estimated size is within ``spark.tonemill.broadcastBytes``, it is broadcast and no post is shuffled.
2. For a larger table, a Bloom filter of all words and the values of the most frequent words in the first input are
   broadcast once, up to that limit. A post is processed map-side if the filter rules out all of its other words.
3. Only the remaining posts are hashed into blocks of about ``spark.tonemill.blockTokens`` tokens, and a join sends each
   block one copy of each word it is still missing. These words are rare, so the join has no hot key. A second Bloom
   filter keeps the rest of the table out of the shuffle, which a streaming query would repeat for every micro-batch.

For large sets of vectors, only the IDs are broadcast. Executors write the vectors to files, and each batch reads the
ones it needs.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tonemill.arrays import to_arrow, to_numpy
from tonemill.cluster import (
    BLOCK_TOKENS,
    BROADCAST_BYTES,
    TaskFiles,
    limit,
    materialize,
    ship_package,
    shuffles_freed,
)
from tonemill.functions.normalization import token_count, tokens
from tonemill.functions.stemming import stem_tokens
from tonemill.operators.joins import estimate_broadcast_size
from tonemill.operators.membership import WordFilter
from tonemill.operators.text import tokenize_batch, explode_without_pushdown, with_stems
from tonemill.training.vector_files import VectorFiles, should_store_in_files

_BATCH_ROWS = 10_000
_STORED_PARTS = 16
# Approximate task memory per token. Used to convert the size of the values sent to a block into token equivalents.
_TOKEN_BYTES = 32


class TokenMatches(NamedTuple):
    """The tokens of a batch of posts, resolved against a word table.

    Attributes:
        starts: the start offset of each post's tokens in ``entries``, followed by the end offset of the last post.
        entries: the index into ``values`` for each token, or ``len(values)`` if the word is not in the table.
        values: the values of the words used in this batch.
        words: the word for each value.
    """

    starts: np.ndarray
    entries: np.ndarray
    values: np.ndarray
    words: list[str]


Kernel = Callable[[TokenMatches], np.ndarray]
# Maps a batch of posts and its matches for each value column to output columns with any number of rows.
BatchFunction = Callable[[pa.RecordBatch, list[TokenMatches]], list[pa.Array]]


class WordLookup:
    """A distributed lookup from the tokens of cleaned posts to the value columns of a table keyed by ``word``.

    Args:
        table: a table with unique words. It is scanned several times, so it should be stored or materialized.
        values: the column or columns to look up, numeric or fixed-length arrays. Null means the word has no value.
        stem: whether to stem tokens before the lookup. The table's words are never stemmed.

    Attributes:
        size: the number of words.
        width: the array length of the first value column, if it contains arrays.
    """

    def __init__(
        self, table: DataFrame, values: str | Sequence[str], stem: bool = True
    ):
        values = [values] if isinstance(values, str) else list(values)
        self.table = table.select("word", *values)
        self.stem = stem
        self._spark = table.sparkSession
        is_array = isinstance(table.schema[values[0]].dataType, ArrayType)
        width = F.max(F.array_size(values[0])) if is_array else F.lit(None)
        self.size, self.width, self._bytes = self.table.agg(
            F.count("*"), width, estimate_broadcast_size(self.table)
        ).first()
        self.fits = self._bytes <= limit(self._spark, BROADCAST_BYTES)
        self._shared: Broadcast | None = None
        self._lock = threading.Lock()

    @classmethod
    def joined(cls, lookups: Sequence["WordLookup"]) -> "WordLookup":
        """Merge lookups that share the same ``stem`` setting into one, with a value column for each."""
        tables = [
            lookup.table.toDF("word", f"value_{i}") for i, lookup in enumerate(lookups)
        ]
        table = materialize(
            reduce(partial(DataFrame.join, on="word", how="full"), tables)
        )
        return cls(table, table.columns[1:], lookups[0].stem)

    def apply(
        self,
        posts: DataFrame,
        kernel: Kernel,
        output_col: str,
        data_type: DataType,
        keep: Sequence[str],
    ) -> DataFrame:
        """Apply the kernel to each post and return the ``keep`` columns with the result in ``output_col``.

        ``posts`` must have a ``cleaned`` column. The result is null where ``cleaned`` is null.
        """
        return self.apply_each(posts, {output_col: kernel}, data_type, keep)

    def apply_each(
        self,
        posts: DataFrame,
        kernels: dict[str, Kernel],
        data_type: DataType,
        keep: Sequence[str],
    ) -> DataFrame:
        """Like :meth:`apply`, but with one kernel per value column, keyed by output column name."""
        posts = posts.select(*dict.fromkeys([*keep, "cleaned"]))
        schema = StructType([posts.schema[column] for column in keep])
        for output_col in kernels:
            schema.add(output_col, data_type)
        return self.flat_map(
            posts, partial(_apply_kernels, tuple(keep), tuple(kernels.values())), schema
        )

    def flat_map(
        self, posts: DataFrame, batch_fn: BatchFunction, schema: StructType
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch of posts and return its output rows. Every post is in exactly one batch."""
        ship_package(self._spark)
        schema = schema.toNullable()
        with ExitStack() as stack:
            with self._lock:
                if self.fits and self._shared is None:
                    self._shared = self._spark.sparkContext.broadcast(
                        _collect_entries(self.table, self._bytes)
                    )
                elif not self.fits and (
                    self._shared is None or not len(self._shared.value.decided)
                ):
                    # Persist the posts: they are scanned twice, and text cleaning is the most expensive step.
                    if posts.storageLevel == StorageLevel.NONE:
                        stack.callback(posts.persist(StorageLevel.DISK_ONLY).unpersist)
                    self._shared = self._spark.sparkContext.broadcast(
                        self._most_wanted(posts)
                    )
            task = _LookupTask(
                batch_fn, to_arrow_schema(schema), self.stem, self._shared
            )
            if self.fits:
                return posts.mapInArrow(task.finish_all, schema)

            first_pass_schema = (
                StructType().add("done", schema).add("post", posts.schema.toNullable())
            )
            first_pass_schema.add("lacking", ArrayType(StringType()))
            first_pass_df = posts.mapInArrow(
                partial(task.finish_some, to_arrow_schema(first_pass_schema)),
                first_pass_schema,
            )
            first_pass_df = materialize(
                first_pass_df.withColumn(
                    "lot", F.xxhash64(F.monotonically_increasing_id())
                )
            )
        is_resolved = F.col("lacking").isNull()
        resolved_df = first_pass_df.where(is_resolved).select("done.*")
        pending_df = first_pass_df.where(~is_resolved)
        post_length = F.coalesce(token_count("post.cleaned"), F.lit(1))
        n_tokens, n_missing = pending_df.agg(
            F.sum(post_length), F.sum(F.array_size("lacking"))
        ).first()
        if not n_tokens:
            return resolved_df
        token_equivalents = (
            n_tokens + n_missing * self._bytes / self.size / _TOKEN_BYTES
        )
        block_id = F.pmod(
            "lot",
            F.lit(math.ceil(token_equivalents / limit(self._spark, BLOCK_TOKENS))),
        )
        requests_df = pending_df.select(
            block_id.alias("wanted_by"), F.explode("lacking").alias("word")
        )
        bloom_filter = WordFilter.of(
            requests_df,
            min(n_missing, self.size),
            limit(self._spark, BROADCAST_BYTES) // 2,
        )
        words_by_block = (
            bloom_filter.applied_to(self.table)
            .join(requests_df.distinct(), "word")
            .groupBy("wanted_by")
        )
        posts_by_block = pending_df.select("post", block_id.alias("block")).groupBy(
            "block"
        )
        return resolved_df.union(
            posts_by_block.cogroup(words_by_block).applyInArrow(
                lambda left, right: task.finish_block(left, right), schema
            )
        )

    def _most_wanted(self, posts: DataFrame) -> "_Entries":
        """Collect the table's Bloom filter and the posts' most frequent words, up to the broadcast limit.

        Words that are not in the table are included with null values.
        """
        bloom_filter = WordFilter.of(
            self.table, self.size, limit(self._spark, BROADCAST_BYTES) // 2
        )
        tokens_df = (
            with_stems(posts).select(explode_without_pushdown(F.col("stems")))
            if self.stem
            else posts.select(explode_without_pushdown(tokens("cleaned")))
        )
        # Bucket word frequencies on a log scale so that only a small histogram is collected to the driver.
        frequency_df = (
            tokens_df.toDF("word")
            .fillna("")
            .groupBy("word")
            .agg(F.floor(4 * F.log2(F.count("*"))).alias("demand"))
        )
        with shuffles_freed(frequency_df.join(self.table, "word", "left")) as joined_df:
            candidates_df = materialize(joined_df)
        remaining_bytes = (
            limit(self._spark, BROADCAST_BYTES) - bloom_filter.cells.nbytes
        )
        min_bucket = math.inf
        selected_bytes = 0
        for bucket, bucket_bytes in sorted(
            candidates_df.groupBy("demand")
            .agg(estimate_broadcast_size(self.table))
            .collect(),
            reverse=True,
        ):
            if (remaining_bytes := remaining_bytes - bucket_bytes) >= 0:
                min_bucket = bucket
                selected_bytes = selected_bytes + bucket_bytes
        return _collect_entries(
            candidates_df.where(F.col("demand") >= min_bucket).select(
                self.table.columns
            ),
            selected_bytes,
            bloom_filter,
        )


class _Entries:
    """An in-memory table of words and their values, local to one process.

    Words are kept in Arrow buffers. A dictionary of Python strings would use over ten times as much memory.

    Args:
        bloom_filter: the filter for the full word table, if ``table`` is only a subset of it.

    Attributes:
        decided: the words that can be resolved locally, including those with no value.
    """

    def __init__(self, table: pa.Table, bloom_filter: WordFilter | None = None):
        self.decided = table["word"].combine_chunks()
        self._held = bloom_filter
        self.columns = []
        for name in table.column_names[1:]:
            words, values = table.select(["word", name]).drop_null().columns
            self.columns.append((words.combine_chunks(), to_numpy(values)))

    def lacks(self, words: list[str]) -> np.ndarray:
        """Return a mask of the words that are not available locally but may be in the full table."""
        return (_find_word_indices(self.decided, words) < 0) & self._held.passes(words)


@dataclass(frozen=True)
class _StoredValues:
    """A file-backed matrix whose rows are read on demand from ``vectors`` by their ``token_ids``."""

    vectors: VectorFiles
    token_ids: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        token_ids, inverse = np.unique(self.token_ids[rows], return_inverse=True)
        return self.vectors.take(token_ids)[inverse]


def _collect_entries(
    table: DataFrame, size: int, bloom_filter: WordFilter | None = None
) -> _Entries:
    """Collect a table of ``size`` bytes for broadcast. If it is large, write its vectors to shared storage instead."""
    spark = table.sparkSession
    array_cols = [
        field.name for field in table.schema if isinstance(field.dataType, ArrayType)
    ]
    if not array_cols or not should_store_in_files(spark, size):
        return _Entries(table.toArrow(), bloom_filter)
    vector_files = {}
    for name, width in zip(
        array_cols,
        table.agg(*(F.max(F.array_size(name)) for name in array_cols)).first(),
    ):
        if width:
            dtype = (
                to_arrow_schema(table.schema)
                .field(name)
                .type.value_type.to_pandas_dtype()
            )
            vector_files[name] = VectorFiles(
                TaskFiles.fresh(spark, "lookup"), _STORED_PARTS, width, dtype
            )

    def write_partition(partition: pa.Table) -> pa.Table:
        words = partition.sort_by("word").drop_columns("_part")
        for name, vectors in vector_files.items():
            has_value = to_numpy(words[name].is_valid())
            token_ids = (np.cumsum(has_value) - 1) * vectors.parts + partition["_part"][
                0
            ].as_py()
            if has_value.any():
                vectors.write_part(
                    token_ids[has_value], to_numpy(words[name].drop_null())
                )
            words = words.set_column(
                words.column_names.index(name),
                name,
                pa.array(token_ids, mask=~has_value),
            )
        return words

    schema = StructType(
        [
            StructField(field.name, LongType()) if field.name in vector_files else field
            for field in table.schema
        ]
    )
    partitioned_df = table.withColumn(
        "_part", F.pmod(F.hash("word"), F.lit(_STORED_PARTS))
    )
    stored_df = (
        partitioned_df.repartitionById(_STORED_PARTS, "_part")
        .groupBy("_part")
        .applyInArrow(write_partition, schema.toNullable())
    )
    with shuffles_freed(stored_df) as index_df:
        entries = _Entries(index_df.toArrow(), bloom_filter)
    entries.columns = [
        (
            words,
            (
                _StoredValues(vector_files[name], values)
                if name in vector_files
                else values
            ),
        )
        for name, (words, values) in zip(table.columns[1:], entries.columns)
    ]
    return entries


def _find_word_indices(vocabulary: pa.Array, words: list[str]) -> np.ndarray:
    """Return each word's last index in ``vocabulary``, or -1. Only the few queried words go into a hash table."""
    query_words = pa.array(words, vocabulary.type)
    hits = np.flatnonzero(to_numpy(pc.is_in(vocabulary, query_words)))[::-1]
    return np.append(hits, -1)[
        to_numpy(pc.index_in(query_words, vocabulary.take(hits)).fill_null(-1))
    ]


class _Tokens(NamedTuple):
    starts: np.ndarray
    codes: np.ndarray
    words: list[str]

    def of_posts(self, mask: np.ndarray) -> "_Tokens":
        lengths = np.diff(self.starts)
        return _Tokens(
            np.append(0, np.cumsum(lengths[mask])),
            self.codes[np.repeat(mask, lengths)],
            self.words,
        )

    def matches(self, sources: Sequence[tuple[pa.Array, np.ndarray]]) -> TokenMatches:
        value_indices = np.full(len(self.words), -1)
        values = []
        matched_words = []
        for vocabulary, source_values in sources:
            rows = _find_word_indices(vocabulary, self.words)
            hits = np.flatnonzero(rows >= 0)
            if len(hits):
                value_indices[hits] = len(matched_words) + np.arange(len(hits))
                values.append(source_values[rows[hits]])
                matched_words += [self.words[hit] for hit in hits.tolist()]
        value_indices[value_indices < 0] = len(matched_words)
        return TokenMatches(
            self.starts,
            value_indices[self.codes],
            np.concatenate(values or [np.empty(0)]),
            matched_words,
        )


@dataclass(frozen=True)
class _LookupTask:
    work: BatchFunction
    schema: pa.Schema
    stem: bool
    shared: Broadcast

    def finish_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (self._finish(batch, self._tokens(batch)) for batch in batches)

    def finish_some(
        self, output_schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield results for posts that the broadcast fully resolves, and the other posts with their missing words."""

        def build_batch(n_rows: int, **arrays: pa.Array) -> pa.RecordBatch:
            columns = [
                arrays.get(field.name, pa.nulls(n_rows)).cast(field.type)
                for field in output_schema
            ]
            return pa.record_batch(columns, output_schema)

        for batch in batches:
            batch_tokens = self._tokens(batch)
            is_missing = self.shared.value.lacks(batch_tokens.words)[batch_tokens.codes]
            missing_counts = np.add.reduceat(is_missing, batch_tokens.starts[:-1])
            is_pending = missing_counts > 0
            if not is_pending.all():
                results = self._finish(
                    batch.filter(~is_pending), batch_tokens.of_posts(~is_pending)
                )
                yield build_batch(len(results), done=results.to_struct_array())
            missing_words = pa.array(batch_tokens.words, pa.string()).take(
                batch_tokens.codes[is_missing]
            )
            missing_by_post = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(missing_counts[is_pending])), missing_words
            )
            yield build_batch(
                len(missing_by_post),
                post=batch.filter(is_pending).to_struct_array(),
                lacking=missing_by_post,
            )

    def finish_block(self, posts: pa.Table, block_words: pa.Table) -> pa.Table:
        block_entries = _Entries(block_words.drop_columns("wanted_by"))
        batches = pa.Table.from_struct_array(posts["post"]).to_batches(_BATCH_ROWS)
        return pa.Table.from_batches(
            [
                self._finish(batch, self._tokens(batch), block_entries)
                for batch in batches
            ]
        )

    def _tokens(self, batch: pa.RecordBatch) -> _Tokens:
        offsets, codes, words = tokenize_batch(batch["cleaned"])
        return _Tokens(offsets, codes, stem_tokens(words) if self.stem else words)

    def _finish(
        self, batch: pa.RecordBatch, batch_tokens: _Tokens, *extra_entries: _Entries
    ) -> pa.RecordBatch:
        sources_by_column = zip(
            *(entries.columns for entries in (self.shared.value, *extra_entries))
        )
        return pa.record_batch(
            self.work(batch, list(map(batch_tokens.matches, sources_by_column))),
            self.schema.names,
        ).cast(self.schema)


def _apply_kernels(
    keep: Sequence[str],
    kernels: Sequence[Kernel],
    batch: pa.RecordBatch,
    matches: list[TokenMatches],
) -> list[pa.Array]:
    is_null = batch["cleaned"].is_null()
    return [
        *map(batch.column, keep),
        *(
            to_arrow(kernel(column_matches), is_null)
            for kernel, column_matches in zip(kernels, matches)
        ),
    ]
