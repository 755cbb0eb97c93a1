"""Read text files with global line numbers.

Numbering does not sort or persist the lines. A first scan counts the lines in each file split, and a running total of
these counts forms the *split index*: the starting line number of each split. Later scans add it to each line's offset
within its split.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import materialize
from tonemill.operators.joins import skew_aware_join
from tonemill.operators.ranking import with_running_total

SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a file, folder or glob as ``line_no``, ``file_name`` and the undecoded ``line_bytes``.

    ``line_no`` is zero-based and continues across files in path order. With ``header``, each file's first line is
    counted but dropped. The files must not change while the result is in use.
    """
    lines = scan_lines(spark, path)
    numbered = join_split_index(
        lines,
        with_running_total(
            compute_split_stats(lines), SPLIT_KEYS, "n_lines", "lines_before"
        ),
    )
    if header:
        numbered = numbered.filter(~F.col("opens_file"))
    return numbered.select(
        "line_no",
        "file_name",
        strip_carriage_return(F.col("line_bytes")).alias("line_bytes"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited ``line_bytes`` with their split keys and a ``scan_no`` that is consecutive within each split.

    Spark recomputes file splits for each action, based on the current configuration and core count. A round trip
    through the scan's RDD, inside the JVM, pins the splits and keeps filter pushdown from changing what is counted.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("value").cast("binary").alias("line_bytes"),
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )


def compute_split_stats(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute and materialize ``n_lines``, ``first_scan_no`` and any extra aggregates for each split."""
    base_aggs = F.count("*").alias("n_lines"), F.min("scan_no").alias("first_scan_no")
    return materialize(lines.groupBy(SPLIT_KEYS).agg(*base_aggs, *extra_aggs))


def join_split_index(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Join lines to the split index, which must have ``lines_before``, and add ``line_no`` and ``opens_file``."""
    # Joining on a hash instead of the path keeps an index of a million splits small enough to broadcast.
    join_key = F.xxhash64(*SPLIT_KEYS)
    keyed_index = materialize(index.withColumn("split", join_key).drop(*SPLIT_KEYS))
    joined = skew_aware_join(
        lines.withColumn("split", join_key), keyed_index, ["split"], ["scan_no"]
    )
    offset = F.col("scan_no") - F.col("first_scan_no")
    is_first_line = (F.col("split_start") == 0) & (offset == 0)
    return joined.withColumns(
        {"line_no": F.col("lines_before") + offset, "opens_file": is_first_line}
    )


def strip_carriage_return(content: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.substring(
        content, 1, F.length(content) - F.endswith(content, F.lit(b"\r")).cast("int")
    )


def is_parquet_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")
