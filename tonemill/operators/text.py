"""Text cleaning, tokenization and corpus statistics for posts."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tonemill.cluster import ship_package, create_local_df
from tonemill.functions.normalization import clean_text, token_count, tokens
from tonemill.functions.stemming import stem_token, stem_tokens
from tonemill.functions.tagging import TAGS

_MAX_SAMPLE_CHARS = 280
# Word boundaries that cleaning introduces: at negation contractions and between the words of a camel-case hashtag.
_WORD_BREAK = re.compile("n't|(?<=[a-z])(?=[A-Z])")


def with_cleaned_text(posts: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add ``cleaned``, the tagged and normalized text that the other text operators take as input."""
    return posts.withColumn("cleaned", _build_cleaning_expr(text_col))


@cache
def _build_cleaning_expr(column: str) -> Column:
    """Build the cleaning expression. Cached so that streams do not repeat hundreds of JVM calls per micro-batch."""
    return clean_text(column)


def with_stems(cleaned: DataFrame) -> DataFrame:
    """Add ``stems``, an array with the stem of each token.

    Tokens repeat heavily, so only the distinct tokens of each Arrow batch are stemmed. This is many times faster than
    stemming every occurrence and, unlike joining to a stem lookup table, avoids a shuffle and key skew.
    """
    ship_package(cleaned.sparkSession)
    return cleaned.withColumn(
        "stems", F.arrow_udf(_stem_batch, ArrayType(StringType()))("cleaned")
    )


def _stem_batch(cleaned: pa.Array) -> pa.Array:
    offsets, codes, words = tokenize_batch(cleaned)
    stems = pa.array(stem_tokens(words), pa.string()).take(codes)
    return pa.ListArray.from_arrays(offsets, stems, mask=cleaned.is_null())


def tokenize_batch(cleaned: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Tokenize and dictionary-encode a batch inside a task, treating null as an empty string.

    Returns:
        The start offset of each text's tokens, followed by the final end offset; the dictionary index of each token;
        and the dictionary of distinct tokens.
    """
    token_lists = pc.split_pattern(cleaned.fill_null(""), " ")
    encoded = token_lists.flatten().dictionary_encode()
    return (
        token_lists.offsets.to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary.to_pylist(),
    )


def explode_without_pushdown(array_col: Column) -> Column:
    """Explode an array into one row per element. A null array produces a single null row.

    For a plain ``explode``, Spark infers a filter on the array size and pushes it down to the scan, which would
    evaluate the whole cleaning expression a second time. No such filter is inferred for ``explode_outer``.
    """
    return F.explode_outer(array_col)


def explode_tokens(
    cleaned: DataFrame, key: str = "line_no", frequent: Sequence[str] | None = None
) -> DataFrame:
    """Explode non-null texts into one row per token, with ``key``, ``position``, ``token`` and ``stem``.

    If ``frequent`` is given (see :func:`estimate_frequent_tokens`), all work runs in the JVM. The choice of tokens
    affects only performance.
    """
    if frequent is not None:
        tokens_df = cleaned.select(
            key, F.posexplode_outer(tokens("cleaned")).alias("position", "token")
        )
        return tokens_df.withColumn("stem", stem_token("token", frequent))
    pairs = F.posexplode_outer(
        F.arrays_zip(tokens("cleaned").alias("token"), F.col("stems").alias("stem"))
    )
    return (
        with_stems(cleaned)
        .select(key, pairs.alias("position", "pair"))
        .select(key, "position", "pair.*")
    )


def estimate_frequent_tokens(
    posts: DataFrame,
    text_col: str = "tweet",
    top_n: int = 4096,
    sample_size: int = 4096,
) -> list[str]:
    """Cheaply estimate the most frequent tokens as all tags plus the ``top_n`` words of the first raw posts."""
    sample = posts.select(F.substring(text_col, 1, _MAX_SAMPLE_CHARS)).take(sample_size)
    sample_text = _WORD_BREAK.sub(" ", " ".join(text or "" for (text,) in sample))
    word_counts = Counter(re.findall("[a-z]+", sample_text.lower()))
    return [*TAGS, *(word for word, _ in word_counts.most_common(top_n))]


def count_posts_by_length(cleaned: DataFrame) -> DataFrame:
    """Return ``n_posts`` per ``token_count`` for non-null texts.

    A corpus of T tokens has at most sqrt(2T) distinct lengths, so the result stays small for any corpus.
    """
    return cleaned.groupBy(token_count("cleaned").alias("token_count")).agg(
        F.count("*").alias("n_posts")
    )


def compute_length_histogram(lengths_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram from :func:`count_posts_by_length`. The last bin includes its upper edge."""
    window = Window.partitionBy("bin_no")
    exploded_df = lengths_df.withColumn(
        "bin_no", F.explode(F.lit(list(range(bins))))
    ).withColumns(
        {
            "shortest": F.min("token_count").over(window),
            "longest": F.max("token_count").over(window),
        }
    )
    length_range = (F.col("longest") - F.col("shortest")).cast("double")
    raw_bin = F.floor(
        F.try_divide(
            (F.col("token_count") - F.col("shortest")).cast("double") * bins,
            length_range,
        )
    )
    # If all lengths are equal, widen the range by half a token on each side so that they fall in the middle bin.
    assigned_bin = F.when(length_range == 0, bins // 2).otherwise(
        F.least(raw_bin, F.lit(bins - 1))
    )
    start = F.col("shortest") - F.when(length_range == 0, 0.5).otherwise(0.0)
    total_width = F.greatest(length_range, F.lit(1.0))
    return exploded_df.groupBy(
        "bin_no",
        (start + F.col("bin_no") * total_width / bins).alias("low"),
        (start + (F.col("bin_no") + 1) * total_width / bins).alias("high"),
    ).agg(
        F.sum(
            F.when(assigned_bin == F.col("bin_no"), F.col("n_posts")).otherwise(0)
        ).alias("n_posts")
    )


def length_quantiles(lengths_df: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """From :func:`count_posts_by_length`, find the minimum length covering each fraction of posts (in thousandths)."""
    window = Window.partitionBy("per_mille")
    cumulative_df = lengths_df.withColumn(
        "per_mille", F.explode(F.lit(list(per_milles)))
    ).withColumns(
        {
            "covered": F.sum("n_posts").over(window.orderBy("token_count")),
            "total": F.sum("n_posts").over(window),
        }
    )
    candidates_df = cumulative_df.filter(
        1000 * F.col("covered") >= F.col("per_mille") * F.col("total")
    )
    return candidates_df.groupBy("per_mille", F.col("total").alias("n_posts")).agg(
        F.min("token_count").alias("token_count")
    )


def compute_padding_costs(
    lengths_df: DataFrame, pad_lengths: Sequence[int]
) -> DataFrame:
    """From :func:`count_posts_by_length`, compute the truncation and padding for each candidate sequence length."""

    def sum_over_posts(per_post: Column) -> Column:
        return F.coalesce(F.sum(F.col("n_posts") * per_post), F.lit(0))

    def build_cost_struct(pad_length: int) -> Column:
        excess = F.col("token_count") - pad_length
        return F.struct(
            F.lit(pad_length).alias("pad_length"),
            sum_over_posts(F.lit(1)).alias("n_posts"),
            sum_over_posts((excess > 0).cast("int")).alias("truncated_posts"),
            sum_over_posts(F.greatest(excess, F.lit(0))).alias("lost_tokens"),
            sum_over_posts(F.greatest(-excess, F.lit(0))).alias("pad_slots"),
        )

    return lengths_df.agg(
        F.array(*map(build_cost_struct, pad_lengths)).alias("costs")
    ).select(F.inline("costs"))


def count_terms(
    posts: DataFrame,
    terms: Column,
    term_col: str,
    group_cols: Sequence[str] = (),
    *aggregates: Column
) -> DataFrame:
    """Count ``occurrences`` and ``n_posts`` for each distinct element of the ``terms`` arrays, output as ``term_col``.

    Each post's terms are sorted, so a first occurrence can be detected by comparing it with the previous term. This
    avoids a distinct on (post, term) pairs, so all counts are partially aggregated before the shuffle, even on streams.
    """
    sorted_terms_df = posts.withColumn("_terms", F.sort_array(terms))
    previous_terms = F.slice(
        F.array_prepend("_terms", F.lit(None).cast("string")), 1, F.array_size("_terms")
    )
    pairs_df = sorted_terms_df.select(
        "*",
        F.inline_outer(F.arrays_zip("_terms", previous_terms)).alias(
            term_col, "_previous"
        ),
    )
    is_first_occurrence = ~F.col(term_col).eqNullSafe(F.col("_previous"))
    counts = [
        F.count("*").alias("occurrences"),
        F.count_if(is_first_occurrence).alias("n_posts"),
    ]
    return pairs_df.groupBy(term_col, *group_cols).agg(*counts, *aggregates)


def compute_tag_usage(cleaned: DataFrame) -> DataFrame:
    """Count each tag's occurrences per label (0 and 1) and the fraction of that label's posts that contain it."""
    # Append an empty sentinel term to every post; its count is the total number of posts per label.
    terms = F.array_append(
        F.filter(tokens("cleaned"), lambda token: token.isin(*TAGS)), ""
    )
    posts_per_label = F.max("n_posts").over(Window.partitionBy("label"))
    counts_df = count_terms(cleaned, terms, "tag", ["label"]).withColumn(
        "share", F.col("n_posts") / posts_per_label
    )
    tag_labels_df = create_local_df(
        cleaned.sparkSession, list(product(TAGS, (0, 1))), "tag string, label int"
    )
    return tag_labels_df.join(counts_df, tag_labels_df.columns, "left").fillna(0)
