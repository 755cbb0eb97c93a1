"""Check queries against hand-computed results on tiny tables. All posts are synthetic."""

import math
from datetime import date

import pytest

from tests import handmade, plain
from tests.support import rows
from tonemill.plans import scoring
from tonemill.plans.catalog import discover_queries

QUERIES = discover_queries()

# (batch, label, probability). Covers a score at the threshold, a batch with no positive predictions and a partial batch.
SCORES = [(0, 1, 0.9), (0, 0, 0.6), (1, 1, 0.5), (1, 0, 0.2), (2, 1, 0.8)]
MEAN_BATCH_METRICS = {
    "accuracy": 2 / 3,
    "f1": 5 / 9,
    "loss": 0.397372,
    "precision": 0.5,
    "recall": 2 / 3,
}
LAST_BATCH_METRICS = {
    "accuracy": 1,
    "f1": 1,
    "loss": 0.223144,
    "precision": 1,
    "recall": 1,
}

SENTIMENTS = {"good": 1, "bad": -1, "happy": 1, "sun": 0}
MONDAY = "Mon Apr 01 23:59:59 UTC 2024"
TUESDAY = "Tue Apr 02 00:00:00 UTC 2024"
# The MLP scores these posts 0.9, 0.1, 0.5, 0.5 and the CNN 0.75, 0.25, 0.75, 0.25. The last post gets no score.
POSTS = [
    (1, 4, None, MONDAY, "x", "ann", "good"),
    (2, 4, None, MONDAY, "x", "ann", "bad"),
    (3, 0, None, TUESDAY, "y", "bo", "good bad goods bad cats cats"),
    (4, 0, None, "never", "y", "bo", "@a @b happy"),
    (5, 4, None, TUESDAY, "y", "bo", None),
]
MLP_LOSSES = [-math.log(probability) for probability in (0.9, 0.1, 0.5, 0.5)]
CNN_LOSSES = [-math.log(probability) for probability in (0.75, 0.25, 0.25, 0.75)]


def make_first_axis_vector(value: float) -> list[float]:
    return [value] + [0] * 199


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    logged_scores = [(1, 1, "train", *score) for score in SCORES] + [
        (1, 1, "val", *SCORES[-1]),
        (1, 1, "test", *SCORES[-1]),
    ]
    logged_scores += [(2, 1, "val", 0, 1, 0.0), (2, 1, "val", 0, None, 0.3)]
    score_log = [
        (n, *score[:4], n, *score[4:], None) for n, score in enumerate(logged_scores)
    ]
    tables = {
        "posts": POSTS,
        "test_posts": POSTS[1:4] + [(9, 2, None, None, "z", None, "sun")],
        "word_vectors": [
            (n, word, make_first_axis_vector(value))
            for n, (word, value) in enumerate(SENTIMENTS.items())
        ],
        "model_weights": [
            (0, "mlp", 1, 0, None, make_first_axis_vector(50), 0),
            (1, "mlp", 2, 0, None, [math.log(9) + 1e-6], 0),
            (2, "cnn", 1, 0, 1, make_first_axis_vector(1), 0),
            (3, "cnn", 2, 0, None, [math.log(9)], -math.log(3)),
        ],
        "train_runs": [
            (1, "mlp", 3, [2], "relu", None, None, None, None, 1, 0.1, 0, 0, None),
            (2, "cnn", 3, None, None, [1, 2], 2, 10, True, 1, 0.1, 0, 0, None),
        ],
        "score_log": score_log + score_log[:1],
    }
    folder = handmade.write_tables(tmp_path_factory.mktemp("tiny"), tables)
    return lambda name, condition="true": rows(
        QUERIES[name](spark, folder).filter(condition)
    )


EXPECTED = {
    ("confusion_counts", "split = 'train' OR run_id = 2"): [
        (1, 1, "train", 2, 1, 1, 1, 0),
        (2, 1, "val", 0, 0, 1, 0, 1),
    ],
    ("dataset_metrics", "split = 'train' OR run_id = 2"): [
        (1, 1, "train", 5, 0.432217, 0.6, 2 / 3, 2 / 3, 2 / 3),
        (2, 1, "val", 1, 100, 0, 0, 0, 0),
    ],
    ("batch_metrics", "split = 'train'"): [
        (1, 1, "train", 0, 2, 0.510826, 0.5, 0.5, 1, 2 / 3),
        (1, 1, "train", 1, 2, 0.458145, 0.5, 0, 0, 0),
        (1, 1, "train", 2, 1, 0.223144, 1, 1, 1, 1),
    ],
    ("training_history", "split = 'train'"): [
        (1, 1, "train", 3, 5, 0.397372, 2 / 3, 0.5, 2 / 3, 5 / 9)
    ],
    ("learning_curves", "run_id = 1"): [
        (1, metric, 1, mean, LAST_BATCH_METRICS[metric], LAST_BATCH_METRICS[metric])
        for metric, mean in MEAN_BATCH_METRICS.items()
    ],
    ("model_report", "metric = 'loss'"): [
        (1, "test", "loss", "mlp", 11, 0.223144, True),
        (1, "val", "loss", "mlp", 11, 0.223144, True),
        (2, "test", "loss", "cnn", 57, None, False),
        (2, "val", "loss", "cnn", 57, 100, False),
    ],
    ("dataset_profile", "split = 'test'"): [("test", 3, 3, 1, 11, 200, 40)],
    ("padding_tradeoff", "pad_length <= 20"): [(10, 4, 0, 0, 28), (20, 4, 0, 0, 68)],
    ("tag_counts_by_label", "occurrences > 0"): [
        ("<elong>", 0, 1, 1, 0.5),
        ("<user>", 0, 2, 1, 0.5),
    ],
    ("vector_coverage", "true"): [
        ("posts", 12, 6, 6, 6, 2, 1),
        ("test_posts", 12, 6, 5, 7, 3, 1),
    ],
    ("top_missing_stems", "true"): [
        ("<elong>", 3, 1, 1),
        ("<user>", 1, 2, 1),
        ("cat", 2, 2, 1),
        ("happi", 4, 1, 1),
    ],
    ("stemming_lookup_changes", "true"): [
        ("goods", "good", "gained", 1),
        ("happy", "happi", "lost", 1),
    ],
    ("model_agreement", "n_posts > 0"): [
        (0, 0, 0, 1, 0.25),
        (0, 0, 1, 1, 0.25),
        (1, 0, 0, 1, 0.15),
        (1, 1, 1, 1, 0.15),
    ],
    ("accuracy_by_search_term", "true"): [("x", 1, 1, 0, 0), ("y", 2, 0, 1, 0.5)],
    ("accuracy_by_length", "true"): [
        ("cnn", "1-5", 3, (sum(CNN_LOSSES) - CNN_LOSSES[2]) / 3, 2 / 3),
        ("cnn", "6-10", 1, CNN_LOSSES[2], 0),
        ("mlp", "1-5", 3, (sum(MLP_LOSSES) - MLP_LOSSES[2]) / 3, 2 / 3),
        ("mlp", "6-10", 1, MLP_LOSSES[2], 1),
    ],
    ("sentiment_by_user", "true"): [("ann", 2, 2, 1, 0.5), ("bo", 3, 2, 0, 0.5)],
    ("sentiment_by_day", "true"): [
        (None, 1, 1, 0, 0.25),
        (date(2024, 4, 1), 2, 2, 1, 0.5),
        (date(2024, 4, 2), 2, 1, 1, 0.75),
    ],
    (
        "threshold_sweep",
        "model_name = 'mlp' AND source = 'posts' AND threshold IN (0.05, 0.45, 0.5, 0.95)",
    ): [
        ("mlp", "posts", 0.05, 4, 0.5, 0.5, 1, 2 / 3),
        ("mlp", "posts", 0.45, 4, 0.25, 1 / 3, 0.5, 0.4),
        ("mlp", "posts", 0.5, 4, 0.75, 1, 0.5, 2 / 3),
        ("mlp", "posts", 0.95, 4, 0.5, 0, 0, 0),
    ],
    ("score_calibration", "model_name = 'mlp' AND source = 'posts'"): [
        ("mlp", "posts", 0, 1, 0.1, 1),
        ("mlp", "posts", 5, 2, 0.5, 0),
        ("mlp", "posts", 9, 1, 0.9, 1),
    ],
    ("filter_top_phrases", "true"): [
        (0, rank_no, 1, *phrase, math.log(9))
        for rank_no, phrase in enumerate(
            [("good", 1, 3), ("[PAD]", 0, 148), ("[UNK]", 0, 6), ("bad", -1, 3)], 1
        )
    ],
}


def approx_rows(expected: list[tuple]) -> list:
    return [pytest.approx(row, abs=2e-6) for row in expected]


@pytest.mark.parametrize(
    ("name", "condition"), EXPECTED, ids=[name for name, _ in EXPECTED]
)
def test_query_returns_expected_rows(result, name, condition):
    assert result(name, condition) == approx_rows(EXPECTED[name, condition])


def test_batch_averaged_metrics_weight_partial_and_full_batches_equally(
    result, monkeypatch
):
    monkeypatch.setattr(scoring, "BATCH_SIZE", 3)
    assert plain.shuffle_line_numbers(range(1, 5))[-1] == 4
    loss = ((sum(CNN_LOSSES) - CNN_LOSSES[3]) / 3 + CNN_LOSSES[3]) / 2
    expected = [("cnn", "posts", 2, 4, loss, 2 / 3, 0.25, 0.25, 0.25)]
    assert result(
        "batch_averaged_metrics", "model_name = 'cnn' AND source = 'posts'"
    ) == approx_rows(expected)
