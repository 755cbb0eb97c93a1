"""Queries that ingest the raw input files. Any output is written to a new scratch path in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.cluster import new_scratch_path
from tonemill.jobs import ingestion
from tonemill.plans import inputs
from tonemill.sources.outputs import Table


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw post files and return the well-formed records with typed columns."""
    return ingestion.ingest_posts(
        spark, inputs.load_raw_posts(folder), new_scratch_path(spark, "posts")
    ).drop("held_out")


def ingest_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw vector files and return each word with its id and latest valid vector."""
    return ingestion.ingest_word_vectors(
        spark, inputs.load_raw_vectors(folder), new_scratch_path(spark, "vectors")
    )


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw post and vector lines rejected during ingestion, with the rejection reason."""
    post_files = inputs.load_raw_posts(folder)
    vector_files = inputs.load_raw_vectors(folder)
    return ingestion.audit_delivery(
        spark, post_files, vector_files, new_scratch_path(spark, "audit")
    ).drop("content")


def current_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid vector and version count for each word in the unvalidated vector table."""
    return inputs.vectors(spark, folder).select("word", "line_no", "versions", "vector")


def upsert_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the newer vector release into the vector table and return the result with each word's change type."""
    output_path = new_scratch_path(spark, "vectors")
    Table(spark, f"{output_path}/word_vectors").replace(
        inputs.vectors(spark, folder).select("word", "vector")
    )
    return ingestion.upsert_word_vectors(
        spark, inputs.load_raw_vectors(folder), output_path
    )
