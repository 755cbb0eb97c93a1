"""Queries for labelling posts and assigning them to splits and mini-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import new_scratch_path, materialize
from tonemill.functions.labels import is_usable
from tonemill.jobs import datasets
from tonemill.operators import splits
from tonemill.operators.ranking import top_rows, with_position
from tonemill.operators.text import with_cleaned_text
from tonemill.plans import inputs
from tonemill.sources.inputs import read_input

PREVIEW_ROWS = 25
BATCHED_EPOCHS = (1, 2, 3)


def _read_labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    return splits.label_posts(inputs.posts(spark, folder)).select(
        "line_no", "label", "tweet"
    )


def binary_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-neutral corpus and test posts with their binary label and a ``usable`` flag."""
    corpus_df = read_input(spark, folder, "posts").withColumn("source", F.lit("posts"))
    test_df = read_input(spark, folder, "test_posts").withColumn(
        "source", F.lit("test_posts")
    )
    labelled_df = splits.label_posts(corpus_df.unionByName(test_df))
    return labelled_df.select(
        "source", "line_no", "label", "tweet", is_usable().alias("usable")
    )


def shuffle_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled post a position in the seeded shuffle and the corresponding train/validation split."""
    labelled_df = _read_labelled_posts(spark, folder).drop("tweet")
    split = F.when(
        F.col("position") < int(splits.VAL_SHARE * labelled_df.count()), "val"
    ).otherwise("train")
    return splits.with_shuffle_position(labelled_df).select(
        "line_no", "position", split.alias("split"), "label"
    )


def sample_train_val(spark: SparkSession, folder: str) -> DataFrame:
    """Sample exactly 8,000 validation and 25,000 training posts from the start of the seeded shuffle."""
    split_plan = splits.SplitPlan(
        val_rows=splits.SAMPLE_VAL_ROWS, train_rows=splits.SAMPLE_TRAIN_ROWS
    )
    sample_df = splits.with_split(
        _read_labelled_posts(spark, folder), split_plan
    ).withColumn("key", splits.shuffle_key())
    indexed_df = with_position(
        materialize(sample_df.hint("rebalance")), ["key"], "position"
    )
    return indexed_df.select("line_no", "position", "split", "label", "tweet")


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled post a mini-batch and slot for three epochs, reshuffling both splits every epoch."""
    split_df = splits.with_split(_read_labelled_posts(spark, folder)).select(
        "line_no", "split"
    )
    return splits.with_batches(split_df, BATCHED_EPOCHS).select(
        "epoch", "line_no", "split", "batch_no", "slot"
    )


def cleaning_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and cleaned text of the first shuffled training posts for manual inspection."""
    train_df = splits.with_split(_read_labelled_posts(spark, folder)).filter(
        F.col("split") == "train"
    )
    preview_df = top_rows(
        train_df.withColumn("key", splits.shuffle_key()),
        ["key"],
        PREVIEW_ROWS,
        "preview_no",
    )
    return with_cleaned_text(preview_df).select(
        "preview_no", "line_no", "tweet", "cleaned"
    )


def load_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw post files as labelled training, validation and test sets."""
    return datasets.load_datasets(
        spark, inputs.load_raw_posts(folder), new_scratch_path(spark, "datasets")
    )
