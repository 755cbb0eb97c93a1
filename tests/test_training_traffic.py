"""Tests that a training pass shuffles no features and transfers only the embedding rows in use."""

import pickle
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD, cloudpickle
from pyspark.sql import functions as F

from tests.support import physical_plan, rows
from tonemill.models.classifier import Classifier
from tonemill.models.networks import Perceptron
from tonemill.operators.embedding import Embedding
from tonemill.training import shards
from tonemill.training.blocks import NUM_LANES, Permutations
from tonemill.training.embedding_state import (
    ShardSums,
    ShardPass,
    create_embedding_state,
)
from tonemill.training.minibatch import TrainingSettings, fit
from tonemill.training.shards import Examples


def make_examples(spark, count: int, input_expr: str) -> Examples:
    df = spark.range(count).selectExpr(
        "id AS line_no",
        "'train' AS split",
        "int(id % 2) AS label",
        f"{input_expr} AS x",
    )
    return Examples(df, "x")


class UseCounter:
    """Unpickles as a token-counting function, because executors cannot import this module."""

    def __reduce__(self):
        def count_tokens(shard, state):
            return ShardSums(
                {"rows": np.array(len(shard.labels))},
                np.bincount(shard.inputs.ravel())[:, None],
            )

        return cloudpickle.loads, (cloudpickle.dumps(count_tokens),)


@settings(deadline=None)
@given(st.integers(1, 60), st.integers(0, 9), st.integers(1, 9))
def test_epoch_assigns_every_block_exactly_once(num_bundles, seed, epoch):
    assignments = map(
        Permutations.drawn(num_bundles, seed, epoch).hand, range(num_bundles)
    )
    block_ids = [
        bundle * NUM_LANES + lane
        for assignment in assignments
        for bundle, lanes in assignment.items()
        for lane in lanes
    ]
    assert sorted(block_ids) == list(range(num_bundles * NUM_LANES))


def test_blocks_are_written_once_and_cycles_do_not_shuffle(
    spark, tmp_path, monkeypatch
):
    stored_blocks = []
    plans = []
    store_blocks = shards.store_blocks
    df_class = type(spark.range(0))
    to_arrow = df_class.toArrow
    network = Perceptron((2,), dimension=1)
    monkeypatch.setattr(
        shards,
        "store_blocks",
        lambda *args: stored_blocks.append(store_blocks(*args)) or stored_blocks[-1],
    )
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: plans.append(physical_plan(df)) or to_arrow(df)
    )
    initial_model = Classifier(network, network.initial_weights(1))
    settings = TrainingSettings(2, batch_size=200, local_steps=1)
    with make_examples(spark, 2400, "array(float(id % 2))") as examples:
        assert [
            row[2:4] for row in fit(initial_model, examples, settings, tmp_path).history
        ] == [(3, 2400), (6, 2400)]
        assert (
            len(stored_blocks) == 1
            and len(plans) == 6
            and not any("Exchange" in plan for plan in plans)
        )
        files = list(
            Path(stored_blocks[0].path.removeprefix("file:")).glob("*/*.parquet")
        )
        assert len(files) == 12 and all(
            1 < metadata.num_rows == metadata.num_row_groups
            for metadata in map(pq.read_metadata, files)
        )

        files[0].unlink()
        with pytest.raises(OSError, match="of 2400 rows"):
            fit(initial_model, examples, settings, tmp_path / "damaged")
    assert not files[1].exists()


def test_shuffled_and_collected_bytes_do_not_grow_with_vocabulary_size(
    spark, monkeypatch
):
    collect = RDD.collect
    partition_by = RDD.partitionBy
    traffic = []

    def spy_partition_by(rdd, *args):
        traffic[-1]["shuffled"] += len(pickle.dumps(collect(rdd)))
        return partition_by(rdd, *args)

    def spy_collect(rdd):
        collected = collect(rdd)
        traffic[-1]["collected"] += len(pickle.dumps(collected))
        traffic[-1]["plan"] = rdd.toDebugString().decode()
        return collected

    shard_pass = ShardPass(UseCounter(), 8, np.add, row_width=1, slots=3)
    with make_examples(spark, 100, "array(id % 50, 7)") as examples:
        (cycle,) = examples.dealt(seed=1, epoch=1, cycles=1, workers=2)
        for vocab_size in (10_000, 80_000):
            words_df = spark.range(vocab_size).selectExpr(
                "string(id) AS word", "array(0.5F, 0F) AS vector", "id AS token_id"
            )
            state = create_embedding_state(
                spark,
                Embedding(words_df, vocab_size, np.zeros((2, 2), np.float32)),
                True,
                np.float64,
            )
            traffic.append({"shuffled": 0, "collected": 0})
            with monkeypatch.context() as patch:
                patch.setattr(RDD, "partitionBy", spy_partition_by)
                patch.setattr(RDD, "collect", spy_collect)
                totals, state = state.run(cycle, shard_pass)
            updated_df = (
                state.as_table()
                .select("token_id", F.col("state")[0].alias("first"))
                .filter("first > 0.5")
            )
            assert totals == {"rows": 100} and rows(updated_df) == [
                (n, 102.5 if n == 7 else 2.5) for n in range(50)
            ]
            assert "PartitionerAwareUnionRDD" in traffic[-1].pop("plan")
            state.release()
    assert (
        traffic[1]["collected"] == traffic[0]["collected"] < 1_000
        and traffic[1]["shuffled"] < 100_000
    )
