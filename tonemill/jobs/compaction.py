"""Small-file compaction for tables written by streaming micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.outputs import Table


def compact_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Copy a table's current rows to the ``output`` table as a few large files.

    The source table is not modified, so the stream writing to it can keep running.
    """
    return Table(spark, output).replace(Table(spark, table).read().hint("rebalance"))
