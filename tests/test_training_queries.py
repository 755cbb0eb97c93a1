"""The training queries on generated and handmade tables, judged by their held-out results."""

from functools import partial

import numpy as np
import pytest

from tests import handmade
from tests.support import rows, run_sql, session_settings
from tonemill.cluster import OUTPUT_DIR, WORKERS, run_concurrently
from tonemill.functions.labels import is_usable
from tonemill.models.activations import Activation
from tonemill.models.classifier import Classifier
from tonemill.models.scoring import Scorer
from tonemill.operators.evaluation import evaluate
from tonemill.operators.text import with_cleaned_text
from tonemill.plans import inputs, training
from tonemill.plans.sql import render_sql
from tonemill.sources.outputs import Table
from tonemill.training.progress import Optimizer

EXPERIMENTS = [
    (training.mlp_experiment, "mlp", 50),
    (training.cnn_experiment, "cnn", 150),
    (training.cnn_finetune_experiment, "cnn_finetune", 200),
]


def count_usable_rows(folder: str) -> dict[str, int]:
    sql = f"""
        SELECT if(source = 'posts', split, 'test'), count(*)
        FROM ({render_sql("binary_labels")}) LEFT JOIN ({render_sql("shuffle_and_split")}) USING (line_no)
        WHERE usable GROUP BY ALL
    """
    return dict(zip(*run_sql(sql, folder).to_pydict().values()))


@pytest.fixture
def outputs(spark, tmp_path):
    """The folder in which the queries keep their models."""
    with session_settings(spark, {OUTPUT_DIR: str(tmp_path)}):
        yield tmp_path


@pytest.mark.parametrize(
    ("query", "accuracy"), [(training.mlp_fit, 0.68), (training.cnn_fit, 0.72)]
)
def test_fitted_models_predict_held_out_posts(spark, medium_tables, query, accuracy):
    scores = query(spark, medium_tables).toPandas()
    sizes = count_usable_rows(medium_tables)
    assert scores.split.value_counts().to_dict() == {
        "val": sizes["val"],
        "test": sizes["test"],
    }
    assert ((scores.probability > 0.5) == scores.prediction).all()
    assert (scores.label == scores.prediction)[scores.split == "val"].mean() >= accuracy


def test_a_query_trains_with_the_workers_of_the_session(spark, medium_tables, outputs):
    with session_settings(spark, {WORKERS: 16}):
        scores = (
            training.mlp_fit(spark, medium_tables).where("split = 'val'").toPandas()
        )
    model = outputs / "mlp_fit/model"
    batches = -(-count_usable_rows(medium_tables)["train"] // (16 * 128))
    assert (
        Optimizer.load(spark, model, Classifier.load(spark, model)).updates
        == 10 * batches
    )
    assert (scores.label == scores.prediction).mean() >= 0.68


def test_cross_validation_scores_every_post_by_the_other_folds(
    spark, medium_tables, outputs
):
    scores = training.cross_validate(spark, medium_tables).toPandas()
    sql = f"""
        SELECT line_no, position % 5 FROM ({render_sql("shuffle_and_split")})
        WHERE line_no IN (SELECT line_no FROM ({render_sql("binary_labels")}) WHERE usable AND source = 'posts')
    """
    assert dict(zip(scores.line_no, scores.fold)) == dict(
        zip(*run_sql(sql, medium_tables).to_pydict().values())
    )
    assert (
        scores.n_train == len(scores) - scores.groupby("fold").fold.transform("size")
    ).all()
    accuracy = (scores.label == scores.prediction).groupby(scores.fold).mean()
    summary = (
        Table(spark, outputs / "cross_validate/summary")
        .read()
        .where("metric = 'accuracy'")
        .first()
    )
    assert accuracy.min() >= 0.68
    assert (summary["mean"], summary["std"]) == pytest.approx(
        (accuracy.mean(), accuracy.std())
    )


def test_a_resumed_run_ends_where_an_unbroken_one_does(spark, medium_tables):
    epochs = rows(training.resume_training(spark, medium_tables))
    train_rows = count_usable_rows(medium_tables)["train"]
    assert [row[:3] for row in epochs] == [
        (epoch, epoch > 5, train_rows) for epoch in range(1, 11)
    ]
    assert (
        all(resumed == unbroken for *_, resumed, unbroken in epochs)
        and epochs[-1][3] < 0.62
    )


@pytest.mark.parametrize(
    ("query", "model"),
    [(training.mlp_continue_training, "mlp"), (training.cnn_continue_training, "cnn")],
)
def test_continued_training_starts_at_the_stored_model_and_improves_it(
    spark, awkward_tables, query, model
):
    sql = f"FROM ({render_sql('evaluate_stored_models')}) WHERE source = 'posts' AND model_name = '{model}'"
    (stored,), steps = run_sql(sql, awkward_tables).to_pylist(), rows(
        query(spark, awkward_tables)
    )
    assert [row[:2] for row in steps] == [(step, stored["n"]) for step in range(11)]
    assert steps[0][2] == pytest.approx(stored["loss"]) and steps[-1][2] < steps[0][2]
    assert set(steps[0][3:]) == {0} and min(steps[-1][3:]) > 0


def test_each_model_with_a_function_as_its_activation_gives_its_last_loss_again(
    spark, awkward_tables, outputs
):
    functions = {
        "silu": lambda x: x / (1 + np.exp(-x)),
        "softsign": lambda x: x / (1 + np.abs(x)),
    }
    course = training.mlp_custom_activation(spark, awkward_tables)
    assert course.columns == ["activation", "step", "n", "loss", "weight_shift"]
    posts = with_cleaned_text(inputs.posts(spark, awkward_tables).where(is_usable()))
    steps = rows(course)
    assert [row[:2] for row in steps] == [
        (name, step) for name in functions for step in range(11)
    ]
    for (name, _, n, loss, shift), first in zip(steps[10::11], steps[::11]):
        activation = Activation(name, functions[name])
        saved = Classifier.load(
            spark, outputs / f"mlp_custom_activation/{name}/model", activation
        )
        measured = evaluate(Scorer(saved).score(posts, ["label"]), []).first()
        assert (
            (measured.n, measured.loss) == pytest.approx((n, loss))
            and loss < first[3]
            and shift > first[4] == 0
        )


@pytest.mark.parametrize("query", [training.mlp_fit, training.cnn_fit])
def test_fitting_awkward_rows_scores_each_usable_one_and_equal_texts_alike(
    spark, awkward_tables, query
):
    scores = query(spark, awkward_tables).collect()
    sizes = count_usable_rows(awkward_tables)
    tables = handmade.edge_case_rows()
    sources = {"val": "posts", "test": "test_posts"}
    texts = {
        (split, post[0]): post[-1]
        for split, table in sources.items()
        for post in tables[table]
    }
    outcomes = {(texts[row.split, row.line_no], row.probability) for row in scores}
    assert len(scores) == sizes["val"] + sizes["test"]
    assert len(outcomes) == len(dict(outcomes)) and all(
        0 < probability < 1 for _, probability in outcomes
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    """The awkward tables, with more delivered records whose labels can be learned."""
    tables = handmade.edge_case_rows()
    for n in range(600):
        text = " ".join(
            [
                ["bad", "good"][n % 2],
                ["day", "run", "rain"][n % 3],
                *["sky"] * (n % 7 == 0),
            ]
        )
        record = f"{4 * (n % 2)},{n},,none,ann,{text}".encode()
        tables["post_lines"].append(
            (1000 + n, "train.csv" if n % 5 else "test.csv", record)
        )
    return handmade.write_tables(tmp_path_factory.mktemp("delivery"), tables)


def test_models_learn_from_prepared_features_alone(spark, delivery):
    scores = training.fit_prepared_features(spark, delivery).toPandas()
    sql = f"FROM ({render_sql('load_datasets')}) WHERE split <> 'train' AND label IN (0, 1) AND tweet IS NOT NULL"
    assert sorted(scores.line_no) == sorted(
        2 * run_sql(sql, delivery)["line_no"].to_pylist()
    )
    assert scores.columns.tolist() == [
        "model_name",
        "line_no",
        "split",
        "label",
        "probability",
        "prediction",
    ]
    assert (scores.label == scores.prediction).groupby(
        scores.model_name
    ).mean().min() > 0.85


@pytest.fixture(scope="module")
def experiments(spark, delivery) -> dict:
    """The results of the study and of each of its experiments alone, by query."""
    queries = [training.compare_models, *(query for query, _, _ in EXPERIMENTS)]
    results = run_concurrently(
        spark, *(partial(query, spark, delivery) for query in queries)
    )
    return {query: result.toPandas() for query, result in zip(queries, results)}


@pytest.mark.parametrize(("query", "model", "epochs"), EXPERIMENTS)
def test_an_experiment_learns_and_reports_every_epoch(
    delivery, experiments, query, model, epochs
):
    history = experiments[query].set_index(["split", "epoch"]).sort_index()
    every_epoch = [
        (split, epoch) for split in ("train", "val") for epoch in range(1, epochs + 1)
    ]
    assert history.index.tolist() == [("test", epochs), *every_epoch]
    assert history.loss["train", epochs] < history.loss["train", 1]
    assert (
        history.accuracy["val", epochs] > 0.9 and history.accuracy["test", epochs] > 0.9
    )
    sql = f"""
        SELECT split, count(*) FROM ({render_sql("load_datasets")})
        WHERE label IN (0, 1) AND tweet IS NOT NULL GROUP BY ALL
    """
    assert history.n.groupby("split").max().to_dict() == dict(
        zip(*run_sql(sql, delivery).to_pydict().values())
    )
    in_study = experiments[training.compare_models].query("model == @model")
    alone = [history[row.metric][row.split, epochs] for row in in_study.itertuples()]
    assert in_study.value.tolist() == pytest.approx(alone)


def test_the_study_counts_parameters_and_marks_the_best(delivery, experiments):
    results = experiments[training.compare_models]
    sql = f"SELECT max(list_max(token_ids)) + 1 FROM ({render_sql('prepare_sequence_dataset')})"
    parameters = {
        "mlp": 29_889,
        "cnn": 33_681,
        "cnn_finetune": 33_681 + 200 * run_sql(sql, delivery)[0][0].as_py(),
    }
    assert (
        len(results) == 30
        and (results.model.map(parameters) == results.parameters).all()
    )
    for (_, metric), rivals in results.groupby(["split", "metric"]):
        best = rivals.value.min() if metric == "loss" else rivals.value.max()
        assert (
            rivals.is_best == (rivals.value == best)
        ).all() and rivals.n.nunique() == 1
