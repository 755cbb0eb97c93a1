"""Check approximate queries against exact counts and a naive bootstrap."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import handmade
from tests.support import rows, run_sql
from tonemill.operators.vocabulary import (
    estimate_vocabulary_sizes,
    estimate_frequent_stems,
)
from tonemill.plans import scoring, vocabulary
from tonemill.plans.sql import render_sql


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_vocabulary_size_matches_exact_counts(spark, folder):
    sql = f"SELECT token, stem, polarity FROM ({render_sql('tokenize_posts')}) JOIN posts USING (line_no)"
    tokens = run_sql(sql, folder).to_pandas()
    label = tokens.polarity.where(tokens.polarity != 2) // 4
    tokens_by_scope = {
        "all": tokens,
        "negative": tokens[label == 0],
        "positive": tokens[label == 1],
    }
    estimates = rows(vocabulary.approx_vocabulary_size(spark, folder))
    for (scope, n_tokens, *distinct_counts), (expected_scope, scope_tokens) in zip(
        estimates, tokens_by_scope.items(), strict=True
    ):
        assert (scope, n_tokens) == (expected_scope, len(scope_tokens))
        assert distinct_counts == pytest.approx(
            [scope_tokens.token.nunique(), scope_tokens.stem.nunique()], rel=0.03
        )


def test_approx_frequent_stems_match_exact_counts(spark, folder):
    exact_counts = (
        run_sql(render_sql("build_vocabulary"), folder)
        .to_pandas()
        .set_index("stem")
        .occurrences
    )
    vector_words = run_sql(render_sql("current_word_vectors"), folder)[
        "word"
    ].to_pylist()
    actual = (
        vocabulary.approx_frequent_stems(spark, folder).toPandas().set_index("stem")
    )
    frequencies = exact_counts / exact_counts.sum()
    assert (
        set(exact_counts.index[frequencies >= 0.001])
        <= set(actual.index)
        <= set(exact_counts.index[frequencies >= 0.0005])
    )
    assert (actual.estimate - exact_counts).abs().max() <= 0.00025 * exact_counts.sum()
    assert (actual.n_tokens == exact_counts.sum()).all() and (
        actual.has_vector == actual.index.isin(vector_words)
    ).all()


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    rare_word = F.translate(F.col("id").cast("string"), "0123456789", "bcdfghjkmn")
    bucket = F.col("id") % 10_000
    text = (
        F.when(bucket < 3_300, "hot")
        .when(bucket < 3_310, "warm")
        .when(bucket < 3_314, "cool")
        .otherwise(rare_word)
    )
    cleaned_df = spark.range(1_000_000, numPartitions=12).select(text.alias("cleaned"))
    estimates = dict(rows(estimate_frequent_stems(cleaned_df).drop("n_tokens")))
    assert estimates == pytest.approx({"hot": 330_000, "warm": 1_000}, abs=250)
    assert estimate_vocabulary_sizes(
        cleaned_df, {"all": F.lit(True)}
    ).first().distinct_stems == pytest.approx(668_603, rel=0.03)


def test_estimates_handle_empty_corpus(spark, tmp_path):
    empty_tables_dir = handmade.write_tables(tmp_path, {})
    expected_sizes = [(scope, 0, 0, 0) for scope in ("all", "negative", "positive")]
    assert (
        rows(vocabulary.approx_vocabulary_size(spark, empty_tables_dir))
        == expected_sizes
    )
    assert rows(vocabulary.approx_frequent_stems(spark, empty_tables_dir)) == []


def test_confidence_intervals_match_row_level_bootstrap(spark, folder):
    labels_sql = f"SELECT line_no, label FROM ({render_sql('binary_labels')}) WHERE usable AND source = 'test_posts'"
    scores = run_sql(
        f"FROM ({render_sql('held_out_scores')}) JOIN ({labels_sql}) USING (line_no) ORDER BY ALL",
        folder,
    )
    sample_indices = np.random.default_rng(0).integers(
        len(scores), size=(20_000, len(scores))
    )
    sample_indices[0] = np.arange(len(scores))
    intervals = rows(scoring.held_out_metric_intervals(spark, folder))
    assert len(intervals) == 4 and intervals == rows(
        scoring.held_out_metric_intervals(spark, folder)
    )
    for model, metric, n, value, low, high in intervals:
        y_true = scores["label"].to_numpy()[sample_indices]
        y_pred = scores[f"{model}_prediction"].to_numpy()[sample_indices]
        f1 = (
            2
            * (y_true & y_pred).sum(axis=1)
            / np.maximum((y_true + y_pred).sum(axis=1), 1)
        )
        bootstrap_values = f1 if metric == "f1" else (y_true == y_pred).mean(axis=1)
        expected_bounds = np.percentile(bootstrap_values, [2.5, 97.5])
        assert (n, value) == (len(scores), pytest.approx(bootstrap_values[0]))
        assert [low, high] == pytest.approx(
            expected_bounds, abs=0.05 * np.ptp(expected_bounds) + 1 / n
        )
