"""A skew-aware join that chooses between broadcasting and salting based on the size of the lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType

from tonemill.cluster import BROADCAST_BYTES, limit, materialize, get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 128


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join a DataFrame with skewed keys to a stored or materialized lookup table with unique keys.

    The lookup table is broadcast if its estimated size is within the broadcast limit. Otherwise ``df`` is salted with
    a hash of ``salt_cols``, and each lookup row is replicated only for the salt values that occur with its key.
    """
    spark = df.sparkSession
    if lookup_df.agg(estimate_broadcast_size(lookup_df)).first()[0] <= limit(
        spark, BROADCAST_BYTES
    ):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    salted_df = materialize(
        df.withColumn(
            "_salt",
            F.pmod(F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(spark))),
        )
    )
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_merge"), [*join_keys, "_salt"], "left"
    ).drop("_salt")


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate that estimates the broadcast size in bytes of string, numeric and numeric array columns."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES)
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            element_bytes = 4 if field.dataType.elementType == FloatType() else 8
            row_bytes += F.coalesce(F.array_size(field.name), F.lit(0)) * element_bytes
        elif isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))
