"""Corpus vocabulary: stem counts and pretrained vector coverage.

All functions expect posts with a non-null ``cleaned`` column. Tokens are pre-aggregated in each task before the
shuffle, and word tables are joined to the aggregated counts, so high-frequency words do not cause skew.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tonemill.cluster import materialize
from tonemill.functions.normalization import tokens
from tonemill.functions.stemming import stem_words
from tonemill.operators.lookup import TokenMatches, WordLookup
from tonemill.operators.ranking import with_position
from tonemill.operators.text import (
    explode_without_pushdown,
    count_terms,
    explode_tokens,
    with_stems,
)

_SKETCH_MERGE_BUCKETS = 256


def stem_dictionary(cleaned_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``token`` with its ``occurrences`` and ``stem``, grouped by ``group_cols``.

    The result is materialized because Spark would otherwise push a filter on ``stem`` below the aggregation and stem
    every occurrence.
    """
    token_counts = (
        cleaned_df.select(
            *group_cols, explode_without_pushdown(tokens("cleaned")).alias("token")
        )
        .groupBy(*group_cols, "token")
        .count()
    )
    return materialize(
        token_counts.withColumnRenamed("count", "occurrences").withColumn(
            "stem", stem_words("token")
        )
    )


def count_stems(cleaned_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Count the ``occurrences`` and document frequency (``n_posts``) of each distinct ``stem``."""
    return count_terms(with_stems(cleaned_df), F.col("stems"), "stem", (), *aggregates)


def filter_used_vectors(
    vectors_df: DataFrame, cleaned_df: DataFrame, use_stemming: bool = True
) -> DataFrame:
    """Keep the vectors whose ``word`` matches a stem in the corpus, or a token if stemming is disabled."""
    corpus_words = cleaned_df.select(
        explode_without_pushdown(tokens("cleaned")).alias("used")
    ).distinct()
    if use_stemming:
        corpus_words = corpus_words.select(stem_words("used").alias("used"))
    # Use a null-safe join: with plain equality, Spark would infer "stem is not null" and test it on every occurrence.
    return vectors_df.join(
        corpus_words, F.col("word").eqNullSafe(F.col("used")), "left_semi"
    )


def with_token_ids(words_df: DataFrame) -> DataFrame:
    """Assign a zero-based ``token_id`` to distinct words in code point order."""
    return with_position(words_df, ["word"], "token_id")


def with_has_vector(
    df: DataFrame,
    vectors_df: DataFrame,
    word_col: str = "stem",
    output_col: str = "has_vector",
) -> DataFrame:
    """Add a boolean column indicating whether ``word_col`` is in ``vectors_df``, whose words must be unique."""
    vector_words = vectors_df.select(
        F.col("word").alias(word_col), F.lit(True).alias(output_col)
    )
    return df.join(vector_words, word_col, "left").fillna(False, output_col)


def find_stemming_effects(dictionary_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return the :func:`stem_dictionary` rows whose vector is lost, gained or swapped by stemming."""
    changed_df = dictionary_df.filter(F.col("stem") != F.col("token"))
    for word_col in ("token", "stem"):
        changed_df = with_has_vector(
            changed_df, vectors_df, word_col, f"{word_col}_known"
        )
    token_known = F.col("token_known")
    stem_known = F.col("stem_known")
    effect = (
        F.when(token_known & stem_known, "swapped")
        .when(token_known, "lost")
        .when(stem_known, "gained")
    )
    return changed_df.filter(effect.isNotNull()).select(
        "token", "stem", effect.alias("effect"), "occurrences"
    )


def compute_vector_coverage(
    cleaned_df: DataFrame, vectors_df: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Compute token, stem and post-level vector coverage for each ``source``.

    The first entry of ``sources`` is the corpus that the vocabulary is built from.
    """
    cleaned_df = materialize(cleaned_df.select("source", "cleaned"))
    vector_words = materialize(
        vectors_df.select("word").distinct().withColumn("known", F.lit(1))
    )
    stem_counts = (
        stem_dictionary(cleaned_df, ["source"])
        .groupBy("stem")
        .pivot("source", list(sources))
        .sum("occurrences")
    )
    has_vector = F.col("known").isNotNull()
    in_vocabulary = has_vector & F.col(sources[0]).isNotNull()

    def aggregate_source(source: str) -> Column:
        def count_tokens_if(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(source))), F.lit(0))

        return F.struct(
            F.lit(source).alias("source"),
            count_tokens_if(F.lit(True)).alias("n_tokens"),
            count_tokens_if(has_vector).alias("tokens_with_vector"),
            count_tokens_if(in_vocabulary).alias("tokens_in_vocabulary"),
            F.count(source).alias("n_stems"),
            F.count(F.when(has_vector, F.col(source))).alias("stems_with_vector"),
        )

    stems_df = stem_counts.join(vector_words, F.col("stem") == F.col("word"), "left")
    stem_totals = stems_df.agg(
        F.array(*map(aggregate_source, sources)).alias("totals")
    ).select(F.inline("totals"))
    posts_df = WordLookup(vector_words, "known").apply(
        cleaned_df, _has_no_matches, "unmatched", BooleanType(), ["source"]
    )
    post_totals = posts_df.groupBy("source").agg(
        F.count_if("unmatched").alias("posts_without_vector")
    )
    return stem_totals.join(post_totals, "source", "left").fillna(
        0, "posts_without_vector"
    )


def _has_no_matches(matches: TokenMatches) -> np.ndarray:
    return np.logical_and.reduceat(
        matches.entries == len(matches.values), matches.starts[:-1]
    )


def estimate_vocabulary_sizes(
    cleaned_df: DataFrame, scopes: dict[str, Column]
) -> DataFrame:
    """Return ``n_tokens`` and approximate distinct token and stem counts for each named filter in ``scopes``.

    Only HyperLogLog sketches are shuffled. Their standard error is 0.8%.
    """
    scope_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in scopes.items())
    )
    tokens_df = explode_tokens(
        cleaned_df.withColumn("scopes", scope_names), key="scopes"
    )
    # Hash the values first because HLL sketches ignore empty strings.
    partial_sketches = tokens_df.groupBy("scopes", _sketch_merge_key()).agg(
        F.count("*").alias("n_tokens"),
        F.hll_sketch_agg(F.xxhash64("token"), 14).alias("token"),
        F.hll_sketch_agg(F.xxhash64("stem"), 14).alias("stem"),
    )

    def aggregate_scope(scope: str) -> Column:
        def value_if_in_scope(col_name: str) -> Column:
            return F.when(F.find_in_set(F.lit(scope), "scopes") > 0, F.col(col_name))

        return F.struct(
            F.lit(scope).alias("scope"),
            F.coalesce(F.sum(value_if_in_scope("n_tokens")), F.lit(0)).alias(
                "n_tokens"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(value_if_in_scope("token"))).alias(
                "distinct_tokens"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(value_if_in_scope("stem"))).alias(
                "distinct_stems"
            ),
        )

    return partial_sketches.agg(
        F.array(*map(aggregate_scope, scopes)).alias("totals")
    ).select(F.inline("totals"))


def estimate_frequent_stems(
    cleaned_df: DataFrame, min_frequency: float = 0.001
) -> DataFrame:
    """Find the stems whose relative frequency among all tokens is at least ``min_frequency``.

    Returns ``stem``, its approximate count ``estimate`` and the exact corpus total ``n_tokens``. Only frequent-items
    sketches are shuffled. They are sized to bound the error at a quarter of the threshold: every stem above the
    threshold is reported, and none below half of it.
    """
    # The error of a sketch that tracks M items is at most 3.5 / M of the total count.
    max_items_tracked = int(3.5 * 4 / min_frequency)
    top_k = int(2 / min_frequency)
    partial_sketches = (
        with_stems(cleaned_df)
        .select(explode_without_pushdown(F.col("stems")).alias("stem"))
        .groupBy(_sketch_merge_key())
        .agg(
            F.count("*").alias("n_tokens"),
            F.expr(f"approx_top_k_accumulate(stem, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that an empty corpus yields no group to combine.
    merged_sketch = partial_sketches.groupBy(F.lit("corpus")).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    top_stems = merged_sketch.select(
        F.inline(estimates).alias("stem", "estimate"), "n_tokens"
    )
    return top_stems.filter(
        F.col("estimate") >= 0.75 * min_frequency * F.col("n_tokens")
    )


def _sketch_merge_key() -> Column:
    """Return a bucket key for two-stage aggregation, so that no task merges sketches from every partition."""
    return (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger")
