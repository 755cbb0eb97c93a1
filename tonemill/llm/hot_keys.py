"""A salted join that splits each key in proportion to its row count to limit skew across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import get_shuffle_partitions
from tonemill.llm.tasks import group_count, hash_bucket

_SALTS_PER_TASK = 8


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, total_rows: int
) -> DataFrame:
    """Inner join ``df`` with ``lookup_df`` on ``join_key``, salting hot keys.

    ``df`` has ``total_rows`` rows, each with a unique ``row_no``. ``lookup_df`` has one row per key. Its ``n_rows``
    column holds the key's row count in ``df`` and is dropped from the result. Only keys that need multiple salts are
    broadcast, and there are fewer than ``_SALTS_PER_TASK`` of them per task regardless of table size.
    """
    rows_per_salt = group_count(
        total_rows, _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    salt_counts_df = lookup_df.withColumn(
        "parts", F.ceil(F.col("n_rows") / rows_per_salt).cast("int")
    ).drop("n_rows")
    hot_keys_df = F.broadcast(
        salt_counts_df.filter("parts > 1").select(join_key, "parts")
    )
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "part", hash_bucket(F.coalesce("parts", F.lit(1)), "row_no")
    )
    replicated_df = salt_counts_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        salted_df.drop("parts")
        .join(replicated_df.drop("parts"), [join_key, "part"])
        .drop("part")
    )
