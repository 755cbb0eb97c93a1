"""Build model inputs from cleaned posts, either as mean-pooled vectors or as padded token id sequences."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructType

from tonemill.cluster import materialize
from tonemill.functions.labels import is_usable
from tonemill.functions.normalization import token_count
from tonemill.operators.embedding import Embedding
from tonemill.operators.joins import skew_aware_join
from tonemill.operators.lookup import TokenMatches, WordLookup
from tonemill.operators.text import explode_tokens
from tonemill.operators.vectors import DIMENSION
from tonemill.operators.vocabulary import filter_used_vectors, with_token_ids

SEQUENCE_LENGTH = 40


def build_vector_lookup(
    vectors_df: DataFrame,
    stem: bool = True,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> WordLookup:
    """Build a lookup of pretrained vectors for pooling, excluding words that cannot appear in cleaned text."""
    filtered_df = vectors_df.filter(F.col("word").rlike(r"\A[a-z<>]+\z")).select(
        "word", "vector"
    )
    return WordLookup(materialize_fn(filtered_df), "vector", stem)


def mean_pool_vectors(
    cleaned_df: DataFrame, vector_lookup: WordLookup, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``features``, the mean of each post's word vectors.

    Repeated tokens count each time. Out-of-vocabulary tokens contribute zero vectors and count in the denominator.
    """
    kernel = partial(mean_vectors, dimension=vector_lookup.width or DIMENSION)
    return vector_lookup.apply(
        cleaned_df, kernel, "features", ArrayType(FloatType()), keep_cols
    )


def mean_vectors(matches: TokenMatches, dimension: int) -> np.ndarray:
    """Mean-pool a batch's word vectors, summing one position at a time so that long posts use no extra memory."""
    vectors = np.vstack(
        [
            matches.values.reshape(-1, dimension),
            np.zeros(dimension, matches.values.dtype),
        ]
    )
    token_counts = np.diff(matches.starts)
    longest_first = np.argsort(-token_counts)
    means = np.empty((len(token_counts), dimension), np.float32)
    for post_indexes in np.array_split(longest_first, len(token_counts) // 256 + 1):
        starts = matches.starts[post_indexes]
        lengths = token_counts[post_indexes]
        sums = np.zeros((len(post_indexes), dimension))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            sums[:num_active] += vectors[
                matches.entries[starts[:num_active] + position]
            ]
        means[post_indexes] = sums / lengths[:, None]
    return means


def token_vectors(
    cleaned_df: DataFrame, vectors_df: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return one row per token of each non-null text with its stem's ``vector`` (or zeros), for custom pooling."""
    lookup_df = materialize(vectors_df.select(F.col("word").alias("stem"), "vector"))
    joined_df = skew_aware_join(
        explode_tokens(cleaned_df), lookup_df, ["stem"], ["line_no", "position"]
    )
    return joined_df.withColumn(
        "vector",
        F.coalesce("vector", F.array_repeat(F.lit(0).cast("float"), dimension)),
    )


def encode_sequences(
    cleaned_df: DataFrame,
    vocab_df: DataFrame,
    keep_cols: Sequence[str],
    length: int = SEQUENCE_LENGTH,
    stem: bool = True,
) -> DataFrame:
    """Return ``keep_cols`` and ``token_ids``, the ids of each post's stems truncated or padded to ``length``.

    ``vocab_df`` is a stored or materialized table with V rows of ``word`` and ``token_id``. Out-of-vocabulary stems
    get the id V, and the padding id is V+1.
    """
    id_lookup = WordLookup(vocab_df, "token_id", stem)
    encode = partial(padded_ids, size=id_lookup.size, length=length)
    return id_lookup.apply(
        cleaned_df, encode, "token_ids", ArrayType(LongType()), keep_cols
    )


def encode_unpadded_sequences(
    cleaned_df: DataFrame, id_lookup: WordLookup, keep_cols: Sequence[str]
) -> DataFrame:
    """Encode posts like :func:`encode_sequences`, but without truncation or padding."""
    posts_df = cleaned_df.select(*keep_cols, "cleaned")
    unknown_id = id_lookup.size

    def encode(batch: pa.RecordBatch, matches: list[TokenMatches]) -> list[pa.Array]:
        starts, entries, values, _ = matches[0]
        token_ids = np.append(values.astype(np.int64), unknown_id)[entries]
        return [
            *map(batch.column, keep_cols),
            pa.ListArray.from_arrays(starts, token_ids),
        ]

    schema = StructType([posts_df.schema[column] for column in keep_cols]).add(
        "token_ids", ArrayType(LongType())
    )
    return id_lookup.flat_map(posts_df, encode, schema)


def padded_ids(matches: TokenMatches, size: int, length: int) -> np.ndarray:
    """Convert a batch's matches to padded token id sequences for a vocabulary of ``size`` words."""
    return np.append(matches.values.astype(np.int64), [size, size + 1])[
        padded_entries(matches, length)
    ]


def padded_entries(matches: TokenMatches, length: int) -> np.ndarray:
    """Return ``length`` indexes per post into the batch's V values, using V for unknown tokens and V+1 for padding."""
    offsets = matches.starts[:-1, None] + np.arange(length)
    is_token = offsets < matches.starts[1:, None]
    padded = np.full(offsets.shape, len(matches.values) + 1)
    padded[is_token] = matches.entries[offsets[is_token]]
    return padded


def embedded(
    encoded_df: DataFrame, embedding: Embedding, key_col: str = "line_no"
) -> DataFrame:
    """Explode ``token_ids`` and join the embedding, returning ``key_col``, ``position``, ``token_id``, ``vector``."""
    exploded_df = encoded_df.select(
        key_col, F.posexplode("token_ids").alias("position", "token_id")
    )
    joined_df = skew_aware_join(
        exploded_df,
        embedding.matrix.select("token_id", "vector"),
        ["token_id"],
        [key_col, "position"],
    )
    return joined_df.select(key_col, "position", "token_id", "vector")


def profile_splits(
    cleaned_df: DataFrame, vector_lookup: WordLookup, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Compute each ``split``'s size and label balance, and the maximum feature width and sequence length.

    Both feature types are built for every usable post, so a bug in either shows up in the reported array sizes.

    Args:
        cleaned_df: a stored or materialized table of ``split``, ``label`` and ``cleaned``.
    """
    usable = is_usable(content="cleaned")
    usable_df = cleaned_df.filter(usable)
    words_df = filter_used_vectors(
        vector_lookup.table.select("word"),
        usable_df.filter(F.col("split") == "train"),
        vector_lookup.stem,
    )
    widths_df = mean_pool_vectors(usable_df, vector_lookup, ["split"]).select(
        "split", F.array_size("features").alias("feature_width")
    )
    encoded_df = encode_sequences(
        usable_df, with_token_ids(words_df), ["split"], length, vector_lookup.stem
    )
    lengths_df = encoded_df.select(
        "split", F.array_size("token_ids").alias("sequence_length")
    )
    combined_df = cleaned_df.withColumn("post", F.lit(True))
    for sizes_df in (widths_df, lengths_df):
        combined_df = combined_df.unionByName(sizes_df, allowMissingColumns=True)
    return combined_df.groupBy("split").agg(
        F.count("post").alias("n_posts"),
        F.count_if(usable).alias("n_usable"),
        F.count_if(usable & (F.col("label") == 1)).alias("n_positive"),
        F.sum(F.when(usable, token_count("cleaned")).otherwise(0)).alias("n_tokens"),
        F.max("feature_width").alias("feature_width"),
        F.max("sequence_length").alias("sequence_length"),
    )
