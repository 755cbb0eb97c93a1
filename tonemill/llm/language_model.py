"""Score documents with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are the words of a text, with A-Z lower-cased, plus an end token. Training n-grams are counted per hash bucket
without pruning, and each bucket becomes one shard of the filter. If the filter's measured size is within the broadcast
limit, it is broadcast and scoring is a single scan. Otherwise it stays a DataFrame, and each block of documents sends
one lookup per distinct n-gram to the shards. For a word, the response holds its quantized level and its exact count.
Both strategies probe the same bits and produce the same scores.

Token probabilities use Jelinek-Mercer smoothing (Jelinek and Mercer, 1980): the relative frequency given the context is
interpolated with the probability given the next shorter context, down to an add-one unigram.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.arrays import to_numpy
from tonemill.cluster import BROADCAST_BYTES, limit, materialize
from tonemill.llm import bloom, counting, tasks
from tonemill.llm.words import Words, extend_ngram_hashes, mix_hashes

_END_TOKEN_HASH = mix_hashes(np.zeros(1, np.uint64))[0]
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
_MIN_BUCKETS = 8
_BASELINE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double"
_RESPONSE_SCHEMA = f"{counting.RESPONSE_SCHEMA}, kind int"
_WORD_COUNTS, _WORD_LEVELS, _LONGER_LEVELS = range(3)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Estimator:
    """Model parameters and corpus statistics that convert the filter's counts into probabilities.

    Attributes:
        context_weight: maximum interpolation weight of a frequent context against the next shorter one.
        tokens: total number of tokens in the training texts.
        vocabulary: number of distinct tokens in the training texts.
    """

    order: int
    context_weight: float
    buckets: int
    tokens: int
    vocabulary: int

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.vocabulary + 1)

    def log_probabilities(self, ngrams: "_Grams", levels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given the filter's levels for ``ngrams.hashes``."""
        counts, *higher_order_counts = bloom.dequantize_levels(levels)
        probabilities = self.unigram(counts)
        for width, raw_counts in enumerate(higher_order_counts, 2):
            # An n-gram cannot be more frequent than its sub-sequences, so capping it removes most false positives.
            context_counts = np.roll(counts, 1) * ngrams.fits(width)
            counts = np.minimum(raw_counts, np.minimum(context_counts, counts))
            weight = self.context_weight * context_counts / (context_counts + 1)
            probabilities = (
                weight * counts / np.maximum(context_counts, 1)
                + (1 - weight) * probabilities
            )
        return ngrams.sum_by_text(np.log10(probabilities))


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model, holding a DataFrame of Bloom filter shards and their total size in bytes.

    All methods read the ``text`` column without truncation. A null or empty text consists of the end token only, and
    duplicate rows are each counted and scored. Scoring preserves all rows and columns, but overwrites columns named
    like its output columns. Empty input produces empty output, and a model fitted on no texts scores every text as 0.
    """

    estimator: Estimator
    shards: DataFrame
    filter_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        context_weight: float = 0.35,
        bits_per_entry: int = 12,
    ) -> "BloomLanguageModel":
        """Fit on all n-grams of up to ``order`` tokens. At 12 bits per entry, the false positive rate is 1%."""
        if order < 1 or not 0 <= context_weight < 1:
            raise ValueError(
                "The order must be positive, and the context's weight at least 0 and below 1."
            )
        texts = docs.select("text")
        buckets = tasks.group_count(
            _total_text_bytes(texts),
            _TEXT_BYTES_PER_BUCKET // max(order - 1, 1),
            _MIN_BUCKETS,
        )
        partial_counts = tasks.map_batches(
            texts,
            partial(_count_ngrams, order, buckets),
            counting.PARTIAL_COUNTS_SCHEMA,
        )
        by_bucket = tasks.dealt(
            partial_counts.withColumnRenamed("block", "width"), "bucket", buckets
        )
        schema = "bucket int, bits binary, tokens bigint, vocabulary bigint"
        shards = materialize(
            tasks.map_groups(
                by_bucket, "bucket", partial(_build_shard, bits_per_entry), schema
            )
        )
        totals = shards.agg(
            F.sum("tokens"), F.sum("vocabulary"), F.sum(F.length("bits"))
        ).first()
        n_tokens, vocab_size, filter_bytes = (total or 0 for total in totals)
        return cls(
            Estimator(order, context_weight, buckets, n_tokens, vocab_size),
            shards,
            filter_bytes,
        )

    def score(self, docs: DataFrame, is_training: Column | None = None) -> DataFrame:
        """Add a ``score`` column with the log10 probability of each text.

        Args:
            is_training: selects the rows the model was fitted on. If given, baseline columns computed from exact
                counts are also added: ``n_tokens``, ``n_known`` and the add-one unigram ``base_score``.
        """
        broadcast_shards = self._broadcast_filter()
        with_baseline = is_training is not None
        score_schema = StructType.fromDDL(
            f"{_BASELINE_SCHEMA}, score double" if with_baseline else "score double"
        )
        flag = tasks.unique_column_name(docs, "training")
        docs = docs.withColumn(
            flag, is_training.eqNullSafe(True) if with_baseline else F.lit(False)
        ).drop(*score_schema.names)
        schema = StructType([*docs.schema, *score_schema])
        score_fn = partial(
            _score_block, self.estimator, broadcast_shards, with_baseline
        )
        if broadcast_shards is not None and not with_baseline:
            return tasks.map_batches(
                docs,
                lambda batches: map(score_fn, tasks.rebatch_by_bytes(batches)),
                schema,
            ).drop(flag)
        request_fn = partial(
            _build_lookup_requests,
            self.estimator.order if broadcast_shards is None else 1,
            self.estimator.buckets,
            flag,
        )
        lookup_fn = self._count_and_probe if broadcast_shards is None else self._count
        return _run_block_lookups(docs, request_fn, lookup_fn, score_fn, schema).drop(
            flag
        )

    def _broadcast_filter(self) -> Broadcast | None:
        spark = self.shards.sparkSession
        if self.filter_bytes > limit(spark, BROADCAST_BYTES):
            return None
        shards = self.shards.select("bucket", "bits").toLocalIterator(
            prefetchPartitions=True
        )
        return spark.sparkContext.broadcast(
            {bucket: bytes(bits) for bucket, bits in shards}
        )

    def _count(self, sent: DataFrame) -> DataFrame:
        return tasks.map_groups(
            tasks.dealt(sent, "bucket", self.estimator.buckets),
            "bucket",
            _serve_lookup_requests,
            _RESPONSE_SCHEMA,
        )

    def _count_and_probe(self, sent: DataFrame) -> DataFrame:
        copartitioned = (
            tasks.dealt(df, "bucket", self.estimator.buckets)
            for df in (sent, self.shards)
        )
        return tasks.map_cogroups(
            *copartitioned, "bucket", _serve_lookup_requests, _RESPONSE_SCHEMA
        )


class _Grams:
    """Hashed n-grams for a batch of texts.

    Attributes:
        hashes: for each width and token, the hash of the n-gram ending at that token. The end token also serves as
            the start-of-text token.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words.of(pc.ascii_lower(texts))
        self.lengths = words.counts + 1
        self._starts = tasks.lengths_to_offsets(self.lengths)[:-1]
        tokens = np.insert(words.hashes(), np.cumsum(words.counts), _END_TOKEN_HASH)
        self._positions = np.arange(len(tokens)) - np.repeat(self._starts, self.lengths)
        self.hashes = [tokens]
        for _ in range(order - 1):
            self.hashes.append(extend_ngram_hashes(np.roll(self.hashes[-1], 1), tokens))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct unigram hashes and each token's index into them."""
        return np.unique(self.hashes[0], return_inverse=True)

    def longer(self) -> np.ndarray:
        """Return the higher-order n-gram hashes, with one row per width starting at 2."""
        return np.stack(self.hashes)[1:]

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the tokens whose n-gram of this width does not extend past the start of their text."""
        return self._positions >= width - 2

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)


def _total_text_bytes(docs: DataFrame) -> int | None:
    return docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]


def _run_block_lookups(
    docs: DataFrame,
    request_fn: Callable[[int, pa.Table], tasks.Columns],
    lookup_fn: Callable[[DataFrame], DataFrame],
    score_fn: Callable[[pa.Table, pa.Table], tasks.Columns],
    schema: StructType,
) -> DataFrame:
    """Partition rows into blocks, run each block's lookup requests, and score the block with its responses.

    The rows are shuffled only once, with their texts compressed.
    """
    block_col = tasks.unique_column_name(docs, "block")
    n_blocks = tasks.group_count(
        _total_text_bytes(docs),
        tasks.BLOCK_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    hash_cols = [name for name in ("doc_id", "text") if name in docs.columns]
    hashed = docs.withColumns(
        {block_col: F.xxhash64(*hash_cols), "text": F.col("text").cast("binary")}
    )
    salted = tasks.map_batches(hashed, _compress_and_salt, hashed.schema.toNullable())
    blocks = tasks.dealt(
        salted.withColumn(block_col, tasks.hash_bucket(n_blocks, block_col)),
        block_col,
        n_blocks,
    )
    requests = tasks.map_groups(
        blocks,
        block_col,
        lambda block: request_fn(block[block_col][0].as_py(), _decompress_block(block)),
        counting.PARTIAL_COUNTS_SCHEMA,
    )
    responses = tasks.dealt(
        lookup_fn(requests).withColumnRenamed("block", block_col), block_col, n_blocks
    )
    return tasks.map_cogroups(
        blocks,
        responses,
        block_col,
        lambda block, block_responses: score_fn(
            _decompress_block(block), block_responses
        ),
        schema,
    )


def _compress_and_salt(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    salter = tasks.DuplicateSalter()
    for batch in tasks.rebatch_by_bytes(batches):
        *columns, hashes = batch.columns
        columns[batch.schema.get_field_index("text")] = list(
            map(tasks.frozen, batch["text"].to_pylist())
        )
        yield *columns, salter.of(hashes)


def _decompress_block(block: pa.Table) -> pa.Table:
    """Restore a block's original rows by decompressing the texts and dropping the trailing block ID column."""
    texts = pa.array(
        list(map(tasks.thawed, block["text"].to_pylist())), pa.large_binary()
    ).view(pa.large_string())
    return block.set_column(
        block.schema.get_field_index("text"), "text", texts
    ).remove_column(block.num_columns - 1)


def _key_dtype(width: int) -> type:
    """Return the key dtype for an n-gram width.

    Unigrams keep all 64 bits so that the vocabulary size is exact. The filter needs only the low 32 bits.
    """
    return np.uint64 if width == 1 else np.uint32


def _count_ngrams(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_bytes(batches, size=tasks.BLOCK_BYTES):
        ngrams = _Grams(batch["text"], order)
        for width, hashes in enumerate(ngrams.hashes, 1):
            keys, counts = np.unique(hashes[ngrams.fits(width)], return_counts=True)
            yield counting.parcels(width, keys, counts, buckets, _key_dtype(width))


def _build_shard(bits_per_entry: int, bucket: pa.Table) -> tasks.Columns:
    keys, counts = {}, {}
    for width in pc.unique(bucket["width"]).to_pylist():
        width_rows = bucket.filter(pc.equal(bucket["width"], width))
        keys[width], counts[width], _ = counting.sum_counts_by_key(
            width_rows, _key_dtype(width)
        )
    truncated_keys = np.concatenate(
        [
            width_keys.astype(np.uint64) & _LOW_32_BITS_MASK
            for width_keys in keys.values()
        ]
    )
    bits = bloom.build_filter(
        truncated_keys, np.concatenate(list(counts.values())), bits_per_entry
    )
    word_counts = counts.get(1, np.zeros(0, np.int64))
    return (
        bucket["bucket"][:1],
        [bits.tobytes()],
        [word_counts.sum()],
        [len(word_counts)],
    )


def _probe_shard_levels(shard: bytes | None, keys: np.ndarray) -> np.ndarray:
    return bloom.probe_levels(
        np.frombuffer(shard or bytes(8), np.uint64),
        keys.astype(np.uint64) & _LOW_32_BITS_MASK,
    )


def _build_lookup_requests(
    order: int, buckets: int, flag: str, number: int, block: pa.Table
) -> tasks.Columns:
    """Build per-bucket requests for a block's words (with training counts) and higher-order n-grams (no counts)."""
    ngrams = _Grams(block["text"], order)
    words, word_indices = ngrams.words()
    counts = np.bincount(word_indices, np.repeat(to_numpy(block[flag]), ngrams.lengths))
    return _concat_columns(
        counting.parcels(number, words, counts, buckets, np.uint64),
        counting.parcels(
            number,
            tasks.distinct(ngrams.longer().ravel()),
            np.zeros(0),
            buckets,
            np.uint32,
        ),
    )


def _serve_lookup_requests(
    sent: pa.Table, shard: pa.Table | None = None
) -> tasks.Columns:
    """Return a bucket's exact word counts and, if its filter shard is given, the levels of all requested keys."""
    has_counts = pc.greater(pc.binary_length(sent["counts"]), 0)
    word_requests = sent.filter(has_counts)
    ngram_requests = sent.filter(pc.invert(has_counts))
    keys, totals, key_indices = counting.sum_counts_by_key(word_requests, np.uint64)
    responses = {
        _WORD_COUNTS: counting.build_responses(
            word_requests, np.uint64, totals[key_indices]
        )
    }
    if shard is not None:
        probe = partial(
            _probe_shard_levels, shard["bits"][0].as_py() if len(shard) else None
        )
        ngram_levels = probe(counting.unpack_arrays(ngram_requests["keys"], np.uint32))
        responses[_WORD_LEVELS] = counting.build_responses(
            word_requests, np.uint64, probe(keys)[key_indices]
        )
        responses[_LONGER_LEVELS] = counting.build_responses(
            ngram_requests, np.uint32, ngram_levels
        )
    return _concat_columns(
        *(
            (*columns, np.full(len(columns[0]), kind))
            for kind, columns in responses.items()
        )
    )


def _concat_columns(*parts: tasks.Columns) -> tasks.Columns:
    return pa.concat_tables(
        pa.table({str(i): column for i, column in enumerate(part)}) for part in parts
    ).columns


def _probe_broadcast_levels(
    shards: dict[int, bytes], buckets: int, keys: np.ndarray
) -> np.ndarray:
    bucket_ids = counting.assign_buckets(keys, buckets)
    levels = np.empty(len(keys), np.uint8)
    for run in tasks.runs(bucket_ids):
        levels[run] = _probe_shard_levels(shards.get(bucket_ids[run.start]), keys[run])
    return levels


def _score_block(
    estimator: Estimator,
    shards: Broadcast | None,
    with_baseline: bool,
    rows: pa.Table | pa.RecordBatch,
    answers: pa.Table | None = None,
) -> tasks.Columns:
    def read_responses(kind: int, dtype: type) -> np.ndarray:
        return counting.received(answers.filter(pc.equal(answers["kind"], kind)), dtype)

    def get_levels(kind: int, keys: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        levels = (
            read_responses(kind, np.uint8)
            if shards is None
            else _probe_broadcast_levels(shards.value, estimator.buckets, keys)
        )
        return levels[key_indices]

    ngrams = _Grams(rows["text"], estimator.order)
    baseline = []
    (words, word_indices), higher_order = ngrams.words(), np.unique(
        ngrams.longer(), return_inverse=True
    )
    if with_baseline:
        counts = read_responses(_WORD_COUNTS, np.int64)[word_indices]
        baseline = ngrams.lengths, *map(
            ngrams.sum_by_text, [np.sign(counts), np.log10(estimator.unigram(counts))]
        )
    levels_by_width = np.vstack(
        [
            get_levels(_WORD_LEVELS, words, word_indices),
            get_levels(_LONGER_LEVELS, *higher_order),
        ]
    )
    return (
        *rows.columns,
        *baseline,
        estimator.log_probabilities(ngrams, levels_by_width),
    )
