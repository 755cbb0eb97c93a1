"""Queries for individual text cleaning rules, the full cleaning pipeline and statistics on its output."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.cluster import run_concurrently
from tonemill.functions import normalization, tagging
from tonemill.functions.labels import is_usable
from tonemill.functions.rewriting import Rewrite
from tonemill.operators import text
from tonemill.plans import inputs
from tonemill.sources.inputs import read_input

PAD_LENGTHS = (10, 20, 30, 40, 60, 80, 120)
QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)


def _apply_text_transform(
    spark: SparkSession, folder: str, rewrite: Rewrite, name: str = "tagged"
) -> DataFrame:
    return inputs.posts(spark, folder).select("line_no", rewrite("tweet").alias(name))


def tag_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Replace URLs in each post with a tag."""
    return _apply_text_transform(spark, folder, tagging.tag_urls)


def tag_users(spark: SparkSession, folder: str) -> DataFrame:
    """Replace mentions and wiki user links in each post with a tag."""
    return _apply_text_transform(spark, folder, tagging.tag_users)


def tag_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace numbers and times in each post with a tag."""
    return _apply_text_transform(spark, folder, tagging.tag_numbers)


def tag_emoticons(spark: SparkSession, folder: str) -> DataFrame:
    """Replace heart and face emoticons in each post with tags."""
    return _apply_text_transform(spark, folder, tagging.tag_emoticons)


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Remove sentence punctuation from each post and pad slashes with spaces."""
    return _apply_text_transform(spark, folder, tagging.strip_punctuation, "stripped")


def expand_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag the hashtags in each post and split them into words."""
    return _apply_text_transform(spark, folder, tagging.expand_hashtags)


def tag_allcaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase and tag all-caps text in each post."""
    return _apply_text_transform(spark, folder, tagging.tag_allcaps)


def tag_elongations(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse and tag runs of repeated characters in each post."""
    return _apply_text_transform(spark, folder, tagging.tag_elongations)


def tag_text(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all tagging rules to each post."""
    return _apply_text_transform(spark, folder, tagging.tag_text)


def expand_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each post and expand its contractions."""
    return _apply_text_transform(
        spark, folder, normalization.expand_contractions, "expanded"
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each post to lowercase ASCII words without applying the tagging rules."""
    return _apply_text_transform(
        spark, folder, normalization.normalize_text, "normalized"
    )


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag and normalize each post and add its token count."""
    cleaned_df = text.with_cleaned_text(inputs.posts(spark, folder)).select(
        "line_no", "cleaned"
    )
    return cleaned_df.withColumn("token_count", normalization.token_count("cleaned"))


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Explode posts into one row per token, with its position and stem."""
    frequent_tokens, cleaned_df = run_concurrently(
        spark,
        lambda: text.estimate_frequent_tokens(read_input(spark, folder, "posts")),
        lambda: inputs.read_cleaned_posts(spark, folder),
    )
    return text.explode_tokens(cleaned_df, frequent=frequent_tokens)


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a ten-bin histogram of cleaned post lengths to help choose the sequence length."""
    return text.compute_length_histogram(
        text.count_posts_by_length(inputs.read_cleaned_posts(spark, folder))
    )


def length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sequence lengths that fit 50%, 90%, 95%, 99% and 99.9% of posts without truncation."""
    return text.length_quantiles(
        text.count_posts_by_length(inputs.read_cleaned_posts(spark, folder)),
        QUANTILES_PER_MILLE,
    )


def padding_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tokens truncated and the padding added for each candidate sequence length."""
    return text.compute_padding_costs(
        text.count_posts_by_length(inputs.read_cleaned_posts(spark, folder)),
        PAD_LENGTHS,
    )


def tag_counts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of each tag in negative and positive posts."""
    return text.compute_tag_usage(
        text.with_cleaned_text(inputs.posts(spark, folder).filter(is_usable()))
    )
