import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_table, rows, run_sql, measure_shuffle_bytes
from tonemill.cluster import create_local_df
from tonemill.llm import queries, sql
from tonemill.llm.neighbours import Quantized, nearest_neighbours


def vectors(spark, records: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, records, "vec_id bigint, embedding array<float>")
    )


@settings(deadline=None)
@given(
    arrays(
        np.float32,
        (6, 5),
        elements=st.floats(width=32, allow_nan=False, allow_infinity=False),
    )
)
def test_score_bounds_hold_at_any_magnitude(embeddings):
    embeddings = embeddings[embeddings.any(axis=1)]
    block = Quantized.of(np.arange(len(embeddings)), embeddings)
    lower, upper = block.score_bounds(block)
    exact = embeddings.astype(np.float64) @ embeddings.T
    assert (lower <= exact).all() and (exact <= upper).all()


def test_score_bounds_prune_most_pairs():
    block = Quantized.of(
        np.arange(2000),
        np.random.default_rng(0).normal(size=(2000, 64)).astype(np.float32),
    )
    lower, upper = block.rows(slice(50)).score_bounds(block)
    assert (upper >= np.sort(lower)[:, [-20]]).mean() < 0.02


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 16, "query_block_rows": 25}])
def test_nearest_neighbours_match_brute_force(spark, blocks):
    rng = np.random.default_rng(2)
    embeddings = (rng.normal(size=(400, 12)) * rng.lognormal(size=(400, 1))).astype(
        np.float32
    )
    # A third of the vectors are duplicates, and some others differ from them by less than the int8 quantization error.
    embeddings[::3] = 3 * embeddings[0]
    embeddings[1:60:3] = embeddings[0] + rng.normal(0, 1e-4, (20, 12))
    df = vectors(spark, list(enumerate(embeddings)))
    actual = rows(nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 7, **blocks))
    expected = []
    for query_id in range(0, 400, 5):
        scores = (embeddings[query_id].astype(np.float64) * embeddings).sum(axis=1)
        nearest = sorted(
            (vec_id for vec_id in range(400) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    assert actual == expected


def test_shuffle_size_scales_linearly_with_vector_count(spark):
    def shuffle_bytes(count: int) -> float:
        df = vectors(
            spark,
            list(
                enumerate(
                    np.random.default_rng(3).normal(size=(count, 32)).astype(np.float32)
                )
            ),
        )
        return measure_shuffle_bytes(
            nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 3, query_block_rows=10)
        )

    assert 3.5 < shuffle_bytes(2000) / shuffle_bytes(500) < 4.5


def test_handles_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (2, [-5, 9]), (3, [-1, 0])]
    df = vectors(
        spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_embeddings, 10)]
    )
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, -1),
        (2, 1, 1, 3),
        (2, 2, 3, -3),
        (3, 1, 1, -1),
        (3, 2, 2, -3),
    ]
    assert rows(nearest_neighbours(df, df, 20)) == expected


@pytest.mark.parametrize(("asked", "offered"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_input_or_only_self_match_returns_no_neighbours(spark, asked, offered):
    assert (
        rows(
            nearest_neighbours(
                vectors(spark, [(1, [1])] * asked),
                vectors(spark, [(1, [1])] * offered),
                3,
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(sql.EMBEDDING_NEIGHBOURS, small_tables)
    assert_same_table(
        queries.embedding_neighbours(spark, small_tables).toArrow(), expected
    )
