"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.files import Folder

_POST_SCHEMA = "line_no bigint, polarity int, post_id bigint, posted string, search_term string, user_name string, tweet string"

SCHEMAS = {
    "posts": _POST_SCHEMA,
    "test_posts": _POST_SCHEMA,
    "post_lines": "line_no bigint, file_name string, record_bytes binary",
    "word_vectors": "line_no bigint, word string, vector array<float>",
    "vector_lines": "line_no bigint, line_text string",
    "model_weights": (
        "unit_id bigint, model_name string, layer_no int, unit_no int, filter_width int, weights array<float>, "
        "bias float"
    ),
    "train_runs": (
        "run_id bigint, model_kind string, embed_size int, layer_sizes array<int>, activation string, "
        "filter_sizes array<int>, num_filters int, vocab_size int, finetune_emb boolean, epochs int, "
        "learning_rate double, l2reg double, dropout double, started_at timestamp"
    ),
    "score_log": (
        "score_id bigint, run_id bigint, epoch int, split string, batch_id bigint, line_no bigint, label int, "
        "probability double, logged_at timestamp"
    ),
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``folder``."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def repartition_small_scan(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Repartition a small scan across all cores by ``key``, ahead of expensive per-row work.

    Parquet files are split only at row group boundaries, so a few small files would leave most cores idle. An input
    that is large enough to use every core is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        len(files) >= num_cores
        or sum(Folder.at_uri(spark, file).size() for file in files)
        >= num_cores * _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(num_cores, key)
