import math
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_documents, prose, write_corpus
from tests.support import physical_plan, rows
from tonemill.cluster import create_local_df
from tonemill.llm import queries
from tonemill.llm.labelled import fit_logistic, sample_labelled_docs
from tonemill.llm.quality import QualityClassifier
from tonemill.llm.rule_ensemble import RuleEnsemble
from tonemill.llm.text_statistics import STATISTICS, text_statistics
from tonemill.models.activations import sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int"
# Transformations that deliberately corrupt a text to produce low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: (text[:20] + " ") * 30,
]
CORPUS = [
    (n, prose(n) if n % 4 else TEXT_CORRUPTIONS[n % 3](prose(n)), "web")
    for n in range(200)
]


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark,
        [(1, "Go go go 42.\nOK |\nOK |", None), (2, None, None), (3, " \n ", None)],
    )
    stats, *blank_rows = (
        docs.orderBy("doc_id")
        .select(text_statistics("text").alias("all"))
        .select("all.*")
        .collect()
    )
    expected_counts = {
        "short_words": 8,
        "upper_case_words": 2,
        "capitalized_words": 3,
        "letterless_words": 3,
    }
    expected_counts |= {
        "words_with_digits": 1,
        "words_with_symbols": 2,
        "sentence_ends": 1,
        "distinct_words": 5,
    }
    expected_counts |= {
        "commonest_word": 2,
        "stutters": 1,
        "distinct_pairs": 7,
        "word_length": 15,
    }
    assert {name: 8 * stats[name] for name in expected_counts} == expected_counts
    assert (stats.words, stats.words_per_line, stats.distinct_lines) == (
        8,
        8 / 3,
        2 / 3,
    )
    assert {value for row in blank_rows for value in row} == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (500, 12))
    labels = rng.random(500) < sigmoid(features[:, :2] @ np.array([2.0, -3.0]))
    weights = fit_logistic(features, labels, l1=8)
    gradient = features.T @ (labels - sigmoid(weights[0] + features @ weights[1:]))
    active = weights[1:] != 0
    assert (
        active[:2].all() and active.sum() < 6 and (np.abs(gradient[~active]) <= 8).all()
    )
    np.testing.assert_allclose(
        gradient[active], 8 * np.sign(weights[1:][active]), atol=1e-2
    )


def test_rule_ensemble_learns_conjunction_with_few_rules_and_no_python_udf(spark):
    features = dict(zip("abcd", np.random.default_rng(1).random((4, 3000))))
    labels = ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(int)
    rules = RuleEnsemble.fit(
        {name: column[:2000] for name, column in features.items()}, labels[:2000]
    )
    scores = spark.createDataFrame(pd.DataFrame(features)[2000:]).select(
        rules.probability(F.struct(*features))
    )
    assert ((scores.toArrow()[0].to_numpy() >= 0.5) == labels[2000:]).mean() > 0.98
    assert (
        len(rules.weights) < 40
        and "a > 0." in str(rules)
        and "EvalPython" not in physical_plan(scores)
    )


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs = documents(spark, edge_case_documents())
    labels = [
        (900, 0),
        (903, 1),
        (903, 0),
        (904, None),
        (905, 2),
        (908, 1),
        (908, 1),
        (909, 1),
        (None, 1),
        (5, 1),
    ]
    labels = create_local_df(spark, labels, LABELS_SCHEMA)
    assert rows(sample_labelled_docs(docs, labels, "quality", 10).drop("text")) == [
        (900, 0),
        (908, 1),
        (909, 1),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 2).count() == 2


def test_scores_unseen_and_edge_case_documents(spark):
    docs = documents(spark, CORPUS + edge_case_documents())
    labels = create_local_df(
        spark, [(n, min(n % 4, 1)) for n in range(120)], LABELS_SCHEMA
    )
    scores = QualityClassifier.fit(docs, labels).score(docs)
    actual = scores.collect()
    assert scores.columns == docs.columns and Counter(
        row[:3] for row in actual
    ) == Counter(CORPUS + edge_case_documents())
    assert all(0 < row.score < 1 for row in actual) and "Exchange" not in physical_plan(
        scores
    )
    assert len({(row.text or "", row.score) for row in actual}) == len(
        {row.text or "" for row in actual}
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 > 0)
        for row in actual
        if row.doc_id in range(120, 200)
    )


def reference_statistics(text: str) -> dict[str, float]:
    """Compute the statistics of a single text in pure Python."""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line]
    if not words:
        return dict.fromkeys(STATISTICS, 0.0)
    word_metrics = {
        "word_length": len,
        "short_words": lambda word: len(word) <= 3,
        "upper_case_words": str.isupper,
        "capitalized_words": lambda word: word[0].isupper(),
        "letterless_words": lambda word: not any(map(str.isalpha, word)),
        "words_with_digits": lambda word: any(map(str.isdecimal, word)),
        "words_with_symbols": lambda word: not all(
            char.isalnum() or char in ".,;:'’\"()?-" for char in word
        ),
        "sentence_ends": lambda word: word[-1] in ".?",
    }
    counts = {
        name: sum(map(metric, words)) for name, metric in word_metrics.items()
    } | {
        "distinct_words": len(set(words)),
        "commonest_word": max(Counter(words).values()),
        "stutters": sum(first == second for first, second in pairwise(words)),
        "distinct_pairs": len(set(pairwise(words))) + 1,
    }
    return {name: count / len(words) for name, count in counts.items()} | {
        "words": len(words),
        "vocabulary_growth": math.log1p(len(set(words))) / math.log1p(len(words)),
        "words_per_line": len(words) / len(lines),
        "distinct_lines": len(set(lines)) / len(lines),
    }


def test_compiled_rule_scores_match_reference(spark):
    docs = documents(spark, CORPUS + edge_case_documents())
    classifier = QualityClassifier.fit(
        docs,
        create_local_df(spark, [(n, min(n % 4, 1)) for n in range(120)], LABELS_SCHEMA),
    )
    rules = classifier.rules
    assert any(len(rule) > 1 for rule in rules.weights)
    for row in (
        classifier.score(docs)
        .withColumn("statistics", text_statistics("text"))
        .collect()
    ):
        stats = reference_statistics(row.text or "")
        matched = [
            rule
            for rule in rules.weights
            if all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        ]
        assert row.statistics.asDict() == pytest.approx(stats)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-rules.intercept - sum(map(rules.weights.get, matched))))
        )


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_empty_or_single_class_labels_give_constant_prediction(spark, labels, side):
    docs = documents(spark, CORPUS[:5])
    classifier = QualityClassifier.fit(
        docs, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert rows(
        classifier.score(docs).select(F.sign(F.col("score") - 0.5)).distinct()
    ) == [(side,)]
    assert rows(classifier.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, query, folds, fold
):
    def compute_scores(flip_held_out: bool) -> list:
        labels = [
            (
                n,
                *[(n % 4 > 0) ^ (flip_held_out and crc32(b"%d" % n) % folds == fold)]
                * 2,
            )
            for n in range(200)
        ]
        return rows(
            query(
                spark,
                write_corpus(
                    tmp_path_factory.mktemp("corpus"), CORPUS, np.array(labels).tolist()
                ),
            )
        )

    baseline = compute_scores(False)
    assert baseline == compute_scores(True)
    assert [row[1] for row in baseline] == [
        crc32(b"%d" % n) % folds == fold for n in range(200)
    ]


def test_held_out_accuracy_on_generated_documents(spark, medium_tables):
    labels = queries.read_table(spark, medium_tables, "labels")
    scores = (
        queries.quality_scores(spark, medium_tables)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (scores.predicted == scores.quality).groupby(
        scores.quality
    ).mean().min() >= 0.9
