"""Input readers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import binary_label
from tonemill.operators.text import with_cleaned_text
from tonemill.operators.vectors import get_latest_vectors, filter_valid_vectors
from tonemill.sources.inputs import read_input, repartition_small_scan, get_table_path
from tonemill.sources.posts import PostFiles
from tonemill.sources.vectors import VectorFiles

POST_TABLES = ("posts", "test_posts")


def posts(spark: SparkSession, folder: str, table_name: str = "posts") -> DataFrame:
    """Read a posts table, adding its name as ``source`` and a nullable ``label``.

    Small scans are repartitioned to parallelize text processing.
    """
    return repartition_small_scan(read_input(spark, folder, table_name)).withColumns(
        {"source": F.lit(table_name), "label": binary_label()}
    )


def read_all_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the corpus and test posts."""
    corpus_df, test_df = (
        posts(spark, folder, table_name) for table_name in POST_TABLES
    )
    return corpus_df.unionByName(test_df)


def read_cleaned_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus posts with non-null text and add the ``cleaned`` column."""
    return with_cleaned_text(posts(spark, folder).filter(F.col("tweet").isNotNull()))


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest valid pretrained vector for each word."""
    return get_latest_vectors(
        filter_valid_vectors(read_input(spark, folder, "word_vectors"))
    )


def load_raw_posts(folder: str) -> PostFiles:
    """Return the source for the raw post files."""
    return PostFiles(get_table_path(folder, "post_lines"))


def load_raw_vectors(folder: str) -> VectorFiles:
    """Return the source for the raw word vector files."""
    return VectorFiles(get_table_path(folder, "vector_lines"))
