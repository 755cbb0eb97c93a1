"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from tonemill.cluster import BATCH_BYTES, new_scratch_path, limit
from tonemill.files import Folder
from tonemill.sources.inputs import SCHEMAS

_MIN_BYTES_PER_TASK = 128 * 1024


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files in a folder, using the schema of the input ``table``.

    A micro-batch has up to ``files_per_batch`` files if set. Otherwise it has as many as fit in ``batch_bytes``
    (default: ``spark.tonemill.batchBytes``), and always at least one.
    """
    bytes_limit = "maxBytesPerTrigger", batch_bytes or limit(spark, BATCH_BYTES)
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch) if files_per_batch else bytes_limit
    )
    return spark.readStream.schema(SCHEMAS[table]).option(*rate_limit).parquet(folder)


def read_backfill_stream(
    spark: SparkSession, path: str, table: str, min_batches: int = 3
) -> DataFrame:
    """Read a stored table as a stream, to backfill a streaming job.

    Micro-batches are capped at roughly ``spark.tonemill.batchBytes``, so a larger table yields more batches, not larger
    ones. Batches consist of whole files, so a table with too few files is first repartitioned into a scratch copy.
    """
    stored_df = spark.read.schema(SCHEMAS[table]).parquet(path)
    max_batch_bytes = limit(spark, BATCH_BYTES)
    total_bytes = Folder(spark, path).size()
    num_files = len(stored_df.inputFiles())
    num_batches = max(min_batches, math.ceil(total_bytes / max_batch_bytes))
    if num_files < num_batches:
        tasks_per_batch = min(
            spark.sparkContext.defaultParallelism,
            total_bytes // num_batches // _MIN_BYTES_PER_TASK + 1,
        )
        path = new_scratch_path(spark, table)
        stored_df.repartition(num_batches * tasks_per_batch).write.parquet(path)
        return read_file_stream(spark, path, table, files_per_batch=tasks_per_batch)
    return read_file_stream(
        spark, path, table, batch_bytes=math.ceil(total_bytes / num_batches)
    )
