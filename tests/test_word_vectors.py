"""Tests for word vector training. The posts defined in this module are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tonemill.cli import main
from tonemill.cluster import create_local_df
from tonemill.functions.labels import is_usable
from tonemill.operators.text import count_terms, with_stems
from tonemill.plans import inputs, training
from tonemill.sources.outputs import Table
from tonemill.training.word_vectors import VectorSettings, train_word_vectors

TOPICS = [["bad", "grim", "mud", "rain", "sad"], ["fun", "glad", "good", "sun", "warm"]]


def make_two_topic_posts(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        " ".join(rng.choices([*TOPICS[n % 2], "day"], k=rng.randint(2, 9)))
        for n in range(count)
    ]


def learn_vector_rows(spark, texts: list, settings: VectorSettings) -> list[tuple]:
    return rows(
        train_word_vectors(
            create_local_df(spark, [(text,) for text in texts], "cleaned string"),
            settings,
        )
    )


def test_vectors_match_reference_ppmi_svd(spark):
    texts = make_two_topic_posts(200)
    actual = learn_vector_rows(
        spark,
        [*texts, None, "", "zero", "zero"],
        VectorSettings(4, 2, own_contexts=20, shared_contexts=1),
    )
    counts = Counter(" ".join(texts).split())
    assert [row[:2] for row in actual[:-1]] == sorted(counts.items()) and actual[
        -1
    ] == ("zero", 2, [0] * 4)

    cooccurrence = np.zeros((len(counts), len(counts)))
    for post in (
        [sorted(counts).index(word) for word in text.split()] for text in texts
    ):
        for i, word in enumerate(post):
            np.add.at(
                cooccurrence[word], post[max(i - 2, 0) : i] + post[i + 1 : i + 3], 1
            )
    u, s, _ = np.linalg.svd(
        np.log(
            np.maximum(
                cooccurrence
                * cooccurrence.sum()
                / np.outer(cooccurrence.sum(1), cooccurrence.sum(0)),
                1,
            )
        )
    )
    expected = u[:, :4] * np.sqrt(s[:4])
    vectors = np.array([vector for *_, vector in actual[:-1]])
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-5)


def test_handles_empty_corpus_and_vocabulary_smaller_than_dimension(spark):
    settings = VectorSettings(8, own_contexts=1, shared_contexts=8)
    actual = learn_vector_rows(spark, ["good day", "bad days"], settings)
    assert [row[:2] for row in actual] == [
        ("bad", 1),
        ("day", 2),
        ("good", 1),
    ] and actual[0][2] == actual[2][2]
    assert [np.linalg.norm(vector) for *_, vector in actual] == pytest.approx([1] * 3)
    assert learn_vector_rows(spark, [None, ""], settings) == []


def test_unsupervised_vectors_cluster_words_by_sentiment(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    vectors = (
        training.learn_word_vectors(spark, dataset_dir)
        .toPandas()
        .set_index("word")
        .vector
    )
    usable_df = with_stems(
        inputs.read_cleaned_posts(spark, dataset_dir).where(is_usable())
    )
    counts = count_terms(usable_df, F.col("stems"), "word", ["label"]).toPandas()
    counts = counts.pivot(index="word", columns="label", values="occurrences").fillna(0)
    totals = counts.sum(axis=1)
    polar_words = counts[
        (5000 * totals >= totals.sum())
        & (counts.max(axis=1) >= 0.7 * totals)
        & (counts.index != "")
    ]
    polar_vectors = np.stack(vectors[polar_words.index])
    labels = polar_words.idxmax(axis=1).to_numpy()
    nearest = (polar_vectors @ polar_vectors.T - 9 * np.eye(len(polar_vectors))).argmax(
        axis=1
    )
    assert polar_vectors.shape[1] == 200 and (labels[nearest] == labels).mean() >= 0.9


def test_cli_trains_with_published_vectors_and_activation_import_path(spark, tmp_path):
    records = (
        f"{4 * (n % 2)},{n},,,,{text}\n"
        for n, text in enumerate(make_two_topic_posts(200))
    )
    (tmp_path / "posts.csv").write_text("".join(records))
    posts_args = ["--posts", f"{tmp_path}/posts.csv"]
    output_args = ["--output", f"{tmp_path}/out"]
    main(
        [
            "learn-vectors",
            *posts_args,
            *"--dimension 3 --own-contexts 8 --shared-contexts 8".split(),
            *output_args,
        ]
    )
    train_args = "--dimension 3 --epochs 2 --learning-rate 0.05 --batch-size 4 --activation math:atan".split()
    main(
        [
            "train",
            *posts_args,
            "--vectors",
            f"{tmp_path}/out/releases/0",
            *train_args,
            *output_args,
        ]
    )
    main(
        [
            "evaluate",
            *posts_args,
            "--model",
            f"{tmp_path}/out/model",
            "--model-activation",
            "math:atan",
            *output_args,
        ]
    )
    assert Table(spark, tmp_path / "out/quarantine/vectors").read().isEmpty()
    assert Table(spark, tmp_path / "out/metrics").read().first().accuracy > 0.9


@pytest.mark.parametrize(
    "wrong", [{"window": 0}, {"dimension": 2000}, {"own_contexts": 10_000}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        VectorSettings(**wrong)
