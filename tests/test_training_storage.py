"""Tests for disk and memory usage during training, and for the data collected to the Spark driver."""

import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import rows, session_settings
from tests.test_training import FAST_SETTINGS, PERCEPTRON, POSTS, WORDS
from tests.test_training_traffic import UseCounter, make_examples
from tonemill.cluster import (
    BLOCK_TOKENS,
    BROADCAST_BYTES,
    SHARD_ROWS,
    get_shared_folder,
    create_local_df,
)
from tonemill.operators.embedding import Embedding
from tonemill.operators.features import (
    mean_vectors,
    mean_pool_vectors,
    build_vector_lookup,
)
from tonemill.operators.lookup import TokenMatches
from tonemill.training import vector_files
from tonemill.training.embedding_state import ShardPass, create_embedding_state
from tonemill.training.recipes import Recipe
from tonemill.training.vector_files import VectorFiles

VECTOR_DIMENSION = 1000
SHORT_RECIPE = Recipe(PERCEPTRON, FAST_SETTINGS).adjusted({"epochs": 2})


def list_shared_paths(spark, pattern: str) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).glob(pattern))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_gradient_over_many_shards_does_not_leak_intermediate_files(spark):
    words_df = spark.range(50).selectExpr(
        "string(id) AS word", "array(0.5F, 0F) AS vector", "id AS token_id"
    )
    state = create_embedding_state(
        spark, Embedding(words_df, 50, np.zeros((2, 2), np.float32)), True, np.float64
    )
    files_after_pass = []
    with session_settings(spark, {SHARD_ROWS: 5}), make_examples(
        spark, 100, "array(id % 50)"
    ) as examples:
        for _ in range(3):
            _, state = state.run(
                examples.in_fixed_shards(["train"]),
                ShardPass(UseCounter(), 8, np.add, row_width=1),
            )
            files_after_pass.append(
                list_shuffle_files(spark) | list_shared_paths(spark, "vectors-*")
            )
    assert files_after_pass[2] <= files_after_pass[0]
    assert rows(
        state.as_table().filter("token_id < 50").select(F.col("state")[0]).distinct()
    ) == [(6.5,)]
    state.release()


def make_wide_vectors(spark, seed: int = 1):
    vectors = (
        np.random.default_rng(seed)
        .normal(size=(len(WORDS), VECTOR_DIMENSION))
        .astype(np.float32)
    )
    return create_local_df(
        spark, list(zip(WORDS, vectors)), "word string, vector array<float>"
    )


def toy_splits(spark):
    return create_local_df(
        spark, POSTS, "line_no bigint, split string, label int, tweet string"
    )


def test_vector_files_read_back_any_subset_of_token_ids(spark, monkeypatch):
    monkeypatch.setattr(vector_files, "_PART_BYTES", 300_000)
    vectors_df = spark.range(1000).selectExpr(
        "id AS token_id", "array_repeat(float(id), 200) AS vector"
    )
    store = VectorFiles.of(vectors_df, 1000, 200)
    for count in (0, 1, 30, 300, 1000):
        token_ids = np.sort(np.random.default_rng(count).permutation(1000)[:count])
        np.testing.assert_array_equal(
            store.take(token_ids), np.repeat(token_ids[:, None], 200, axis=1)
        )
    assert store.parts == 3
    store.files.remove(spark)


def toy_posts(spark):
    return toy_splits(spark).selectExpr("line_no", "4 * label AS polarity", "tweet")


def total_file_size(paths: set[Path]) -> int:
    return sum(path.stat().st_size for path in paths if path.exists())


def make_incompressible_vectors(spark, count: int = 2_000):
    """Create incompressible 800-byte vectors for synthetic words that are unaffected by stemming."""
    word_expr = "translate(string(id), '0123456789', 'bcdfghjkmn') AS word"
    vector_expr = "transform(sequence(1, 200), n -> float(hash(id, n) / 2e9)) AS vector"
    return spark.range(count).selectExpr(word_expr, vector_expr, "id AS token_id")


def test_selecting_most_frequent_words_leaves_no_vector_shuffle_files(spark):
    cleaned_df = create_local_df(spark, [(1, "c d")], "line_no int, cleaned string")
    with session_settings(
        spark, {BROADCAST_BYTES: 100_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        lookup = build_vector_lookup(make_incompressible_vectors(spark))
        files_before = list_shuffle_files(spark)
        mean_pool_vectors(cleaned_df, lookup, ["line_no"])
    assert total_file_size(list_shuffle_files(spark) - files_before) < 2_000 * 800 / 2


def test_sharding_examples_leaves_no_shuffle_files(spark):
    with make_examples(spark, 1_000, "array(id % 50, 7)") as examples:
        files_before = list_shuffle_files(spark)
        (cycle,) = examples.dealt(seed=1, epoch=1, cycles=1, workers=2)
        assert list_shuffle_files(spark) <= files_before
        assert sum(len(cycle.read(worker).labels) for worker in range(2)) == 1_000


def test_worker_copies_only_requested_vectors_from_mounted_directory(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).random((8_000, 200), np.float32)
    token_ids = np.r_[0:6_000:8, 7_999]
    store = VectorFiles.fresh(spark, 1, 200, np.float32)
    store.write_part(np.arange(8_000), vectors)
    with monkeypatch.context() as patch:
        patch.setattr(pa, "memory_map", pa.OSFile)
        np.testing.assert_array_equal(store.take(token_ids), vectors[token_ids])
    tracemalloc.start()
    selected = store.take(token_ids)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    store.files.remove(spark)
    np.testing.assert_array_equal(selected, vectors[token_ids])
    assert peak < 3 * selected.nbytes


@pytest.fixture
def collected(spark, monkeypatch) -> list[pa.Table]:
    """Record the Arrow tables collected to the Spark driver during a test."""
    tables, df_class = [], type(spark.range(0))
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: tables.append(to_arrow(df)) or tables[-1]
    )
    return tables


def test_frozen_embedding_near_broadcast_limit_is_not_collected_to_driver(
    spark, collected
):
    embedding = Embedding(
        make_incompressible_vectors(spark), 2_000, np.zeros((2, 200), np.float32)
    )
    with session_settings(spark, {BROADCAST_BYTES: 2_000_000}), make_examples(
        spark, 100, "array(id)"
    ) as examples:
        state = create_embedding_state(spark, embedding, False, np.float32)
        assert state.run(
            examples.in_fixed_shards(["train"]), ShardPass(UseCounter(), 8)
        )[0] == {"rows": 100}
    state.release()
    assert sum(table.nbytes for table in collected) < 10_000


def assert_pooled_without_collecting_vectors(
    spark, collected: list[pa.Table], broadcast_bytes: int
) -> None:
    vectors_df = make_incompressible_vectors(spark)
    cleaned_df = vectors_df.selectExpr(
        "token_id", "if(token_id < 900, concat(word, ' ', word), word) AS cleaned"
    )
    with session_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        features_df = mean_pool_vectors(
            cleaned_df, build_vector_lookup(vectors_df, stem=False), ["token_id"]
        )
    assert rows(features_df) == rows(vectors_df.select("token_id", "vector"))
    assert sum(table.nbytes for table in collected) < 2_000 * 40


def test_lookup_near_broadcast_limit_collects_only_words_to_driver(spark, collected):
    assert_pooled_without_collecting_vectors(spark, collected, 2_000_000)


def test_lookup_over_broadcast_limit_does_not_collect_frequent_word_vectors(
    spark, collected
):
    assert_pooled_without_collecting_vectors(spark, collected, 1_000_000)


def test_rare_word_block_size_is_bounded_by_vector_bytes(spark):
    def measure_block(batch, matches):
        return [pa.array([len(batch)]), pa.array([matches[0].values.nbytes])]

    vectors_df = make_incompressible_vectors(spark)
    schema = StructType.fromDDL("posts bigint, bytes bigint")
    with session_settings(spark, {BROADCAST_BYTES: 10_000, BLOCK_TOKENS: 5_000}):
        blocks_df = build_vector_lookup(vectors_df, stem=False).flat_map(
            vectors_df.selectExpr("word AS cleaned"), measure_block, schema
        )
    num_posts, total_bytes, max_bytes = blocks_df.agg(
        F.sum("posts"), F.sum("bytes"), F.max("bytes")
    ).first()
    assert (num_posts, total_bytes) == (2_000, 2_000 * 800) and max_bytes < 5_000 * 40


def test_pooling_accumulates_in_double_precision_without_upcasting_vectors():
    vectors = np.random.default_rng(1).normal(size=(10_000, 200)).astype(np.float32)
    tracemalloc.start()
    means = mean_vectors(
        TokenMatches(np.arange(0, 10_001, 100), np.arange(10_000), vectors, []), 200
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(
        means,
        vectors.reshape(100, 100, 200).mean(axis=1, dtype=float).astype(np.float32),
    )
    assert peak < 1.5 * vectors.nbytes
