"""Queries on the corpus's stem vocabulary and its coverage by the pretrained vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators import vocabulary
from tonemill.operators.embedding import Embedding
from tonemill.operators.ranking import top_rows
from tonemill.operators.text import with_cleaned_text
from tonemill.plans import inputs

MISSING_STEMS_LIMIT = 100


def stem_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct token in the corpus with its stem."""
    return vocabulary.stem_dictionary(inputs.read_cleaned_posts(spark, folder)).select(
        "token", "stem"
    )


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct stem in the corpus with its occurrence count and post count."""
    return vocabulary.count_stems(inputs.read_cleaned_posts(spark, folder))


def vocabulary_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign contiguous token IDs to the corpus stems that have a pretrained vector."""
    words = inputs.vectors(spark, folder).select("word")
    return vocabulary.with_token_ids(
        vocabulary.filter_used_vectors(words, inputs.read_cleaned_posts(spark, folder))
    )


def embedding_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary's vectors by token ID, followed by one row for unknown words and one for padding."""
    return Embedding.for_corpus(
        inputs.vectors(spark, folder), inputs.read_cleaned_posts(spark, folder)
    ).matrix


def vector_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the vector and vocabulary coverage of the corpus and the held-out posts."""
    cleaned = with_cleaned_text(
        inputs.read_all_posts(spark, folder).filter(F.col("tweet").isNotNull())
    )
    return vocabulary.compute_vector_coverage(
        cleaned, inputs.vectors(spark, folder), inputs.POST_TABLES
    )


def top_missing_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent stems without a pretrained vector, where better vectors would help most."""
    stems = vocabulary.with_has_vector(
        build_vocabulary(spark, folder), inputs.vectors(spark, folder)
    )
    missing = stems.filter(~F.col("has_vector"))
    ranked = top_rows(
        missing, [F.desc("occurrences"), "stem"], MISSING_STEMS_LIMIT, "rank_no"
    )
    return ranked.select("stem", "rank_no", "occurrences", "n_posts")


def stemming_lookup_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens that lose a vector, gain one or map to a different one after stemming."""
    dictionary = vocabulary.stem_dictionary(inputs.read_cleaned_posts(spark, folder))
    return vocabulary.find_stemming_effects(dictionary, inputs.vectors(spark, folder))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct token and stem counts, overall and by label, to size an embedding in advance."""
    scopes = {
        "all": F.lit(True),
        "negative": F.col("label") == 0,
        "positive": F.col("label") == 1,
    }
    return vocabulary.estimate_vocabulary_sizes(
        inputs.read_cleaned_posts(spark, folder), scopes
    )


def approx_frequent_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stems that each make up roughly 0.1% or more of the corpus, and whether they have a vector."""
    frequent = vocabulary.estimate_frequent_stems(
        inputs.read_cleaned_posts(spark, folder)
    )
    return vocabulary.with_has_vector(frequent, inputs.vectors(spark, folder))
