from collections import Counter

from pyspark.sql import functions as F

from tests.support import rows, session_settings
from tonemill.llm.hot_keys import salted_join

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("id AS row_no", "id % 2 * id AS key")
    lookup_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), (F.col("key") + 1).alias("value")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = rows(
            salted_join(skewed_df, lookup_df, "key", 6000).select(
                "row_no", "value", F.spark_partition_id()
            )
        )
    assert [row[:2] for row in actual] == [(n, n % 2 * n + 1) for n in range(6000)]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1500
