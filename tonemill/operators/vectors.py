"""Validation, deduplication and upserts for word vector tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.operators.ranking import last_per_key, with_position

DIMENSION = 200


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements."""
    infinity = F.lit(math.inf).cast("float")
    # NaN sorts above infinity, and array_contains returns null if it finds no match and the array contains a null.
    return F.coalesce(
        (F.array_max(vector_col) < infinity) & ~F.array_contains(vector_col, -infinity),
        F.lit(False),
    )


def filter_valid_vectors(df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the rows with a non-empty ``word`` and a finite ``vector`` of the expected dimension."""
    return df.filter(
        (F.col("word") != "")
        & (F.array_size("vector") == dimension)
        & is_finite("vector")
    )


def get_latest_vectors(valid_df: DataFrame) -> DataFrame:
    """Return the row with the highest ``line_no`` for each word, with the word's row count as ``versions``."""
    return last_per_key(valid_df, ["word"], "line_no", F.count("*").alias("versions"))


def assign_word_ids(valid_df: DataFrame) -> DataFrame:
    """Return each word's latest vector with a ``word_id``, the zero-based index of its line among all valid lines."""
    ids_df = with_position(valid_df.select("line_no"), ["line_no"], "word_id")
    latest_ids_df = (
        valid_df.groupBy("word")
        .agg(F.max("line_no").alias("line_no"))
        .join(ids_df, "line_no")
        .drop("word")
    )
    return valid_df.join(latest_ids_df, "line_no").select("word", "word_id", "vector")


def upsert_vectors(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``. The ``action`` column marks words as kept, inserted or updated."""
    new_vector = (
        F.col("vector").cast(existing_df.schema["vector"].dataType).alias("new_vector")
    )
    joined_df = existing_df.select("word", "vector").join(
        updates_df.select("word", new_vector), "word", "full"
    )
    action = (
        F.when(F.isnull("new_vector"), "kept")
        .when(F.isnull("vector"), "inserted")
        .otherwise("updated")
    )
    return joined_df.select(
        "word",
        action.alias("action"),
        F.coalesce("new_vector", "vector").alias("vector"),
    )
