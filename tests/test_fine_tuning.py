"""Check the cost of an embedding fine-tuning cycle and that its optimizations do not change results."""

import numpy as np
import pytest
from pyspark import RDD

from tests.support import rows
from tests.test_training import CONVNET, FINE_TUNE_RECIPE
from tonemill.training import minibatch
from tonemill.training.adam import SQUARE, Adam, create_initial_state
from tonemill.training.shards import Shard

# Cycles are short enough that a given word may be used by several workers, one worker or none.
SHORT_CYCLE_RECIPE = FINE_TUNE_RECIPE.adjusted(
    {"epochs": 2, "batch_size": 2, "local_steps": 1, "widths": [1, 2]}
)


@pytest.fixture
def shuffles(monkeypatch) -> list[RDD]:
    """Record the RDDs shuffled by `partitionBy` during a test."""
    shuffled_rdds = []
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda *args: shuffled_rdds.append(args[0]) or original_partition_by(*args),
    )
    return shuffled_rdds


def test_deferred_updates_of_unused_embedding_rows_match_dense_updates(monkeypatch):
    rng = np.random.default_rng(1)
    updated_row_counts = []
    original_update_rows = Adam.update_rows
    shard = Shard(
        0,
        rng.permutation(2_500).reshape(500, 5),
        rng.integers(2, size=500),
        np.arange(2_500),
        None,
    )
    embedding_state = rng.random((3, 2_500, 3), np.float32)
    embedding_state[:SQUARE, ::7] = 0
    cycle = minibatch._CycleContext(
        CONVNET,
        FINE_TUNE_RECIPE.settings,
        create_initial_state(np.float32(CONVNET.initial_weights(1))),
        5,
        63,
    )
    monkeypatch.setattr(
        Adam,
        "update_rows",
        lambda *args: updated_row_counts.append(args[1].shape[1])
        or original_update_rows(*args),
    )
    actual = cycle.work(shard, embedding_state)
    assert len(updated_row_counts) == 63 and max(updated_row_counts) < 1_000

    monkeypatch.setattr(minibatch, "_BATCHES_PER_STRETCH", 63)
    expected = cycle.work(shard, embedding_state)
    assert updated_row_counts[63:] == [2_500] * 63
    np.testing.assert_array_equal(actual.rows, expected.rows)
    np.testing.assert_equal(actual.totals, expected.totals)
