"""Queries that build model features: mean-pooled vectors and token id sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import materialize, get_output_folder
from tonemill.jobs import datasets
from tonemill.operators import features
from tonemill.operators.embedding import Embedding
from tonemill.operators.splits import three_way_split
from tonemill.operators.text import with_cleaned_text
from tonemill.operators.vocabulary import filter_used_vectors, with_token_ids
from tonemill.plans import inputs


def pooled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-pool the word vectors of each corpus post."""
    vector_lookup = features.build_vector_lookup(inputs.vectors(spark, folder))
    return features.mean_pool_vectors(
        with_cleaned_text(inputs.posts(spark, folder)),
        vector_lookup,
        ["line_no", "label"],
    )


def sequence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each corpus and test post as 40 token ids, using a vocabulary built from the corpus only."""
    keep_cols = ["source", "line_no", "label"]
    cleaned_df = materialize(
        with_cleaned_text(inputs.read_all_posts(spark, folder)).select(
            *keep_cols, "cleaned"
        )
    )
    vocabulary_df = filter_used_vectors(
        inputs.vectors(spark, folder).select("word"),
        cleaned_df.filter(F.col("source") == "posts"),
    )
    return features.encode_sequences(
        cleaned_df, with_token_ids(vocabulary_df), keep_cols
    )


def embed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the test posts as sequence model input, with one vector per sequence position."""
    embedding = Embedding.for_corpus(
        inputs.vectors(spark, folder), inputs.read_cleaned_posts(spark, folder)
    )
    test_df = with_cleaned_text(inputs.posts(spark, folder, "test_posts"))
    return features.embedded(
        features.encode_sequences(test_df, embedding.numbered_words, ["line_no"]),
        embedding,
    )


def token_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test post token with its stem's pretrained vector (zeros if missing), before mean pooling."""
    test_df = inputs.posts(spark, folder, "test_posts").filter(
        F.col("tweet").isNotNull()
    )
    tokens_df = features.token_vectors(
        with_cleaned_text(test_df), inputs.vectors(spark, folder)
    )
    return tokens_df.select("line_no", "position", "token", "stem", "vector")


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each split's size, class balance and the feature shapes measured on its usable posts."""
    split_df = three_way_split(
        inputs.posts(spark, folder), inputs.posts(spark, folder, "test_posts")
    )
    cleaned_df = materialize(
        with_cleaned_text(split_df).select("split", "label", "cleaned")
    )
    return features.profile_splits(
        cleaned_df, features.build_vector_lookup(inputs.vectors(spark, folder))
    )


def prepare_pooled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build labelled mean-pooled vectors for all three splits from the raw input files."""
    post_files = inputs.load_raw_posts(folder)
    vector_files = inputs.load_raw_vectors(folder)
    return datasets.prepare_pooled_dataset(
        spark,
        post_files,
        vector_files,
        get_output_folder(spark, "prepare_pooled_dataset"),
    )


def prepare_sequence_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build labelled token id sequences for all three splits from the raw input files."""
    post_files = inputs.load_raw_posts(folder)
    vector_files = inputs.load_raw_vectors(folder)
    return datasets.prepare_sequence_dataset(
        spark,
        post_files,
        vector_files,
        get_output_folder(spark, "prepare_sequence_dataset"),
    )
