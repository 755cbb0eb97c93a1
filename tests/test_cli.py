"""End-to-end CLI tests, from text files to predictions. All posts are synthetic."""

import pytest

from tests import handmade
from tests.support import rows
from tonemill.cli import main
from tonemill.sources.outputs import Table
from tonemill.training import minibatch


@pytest.fixture
def files(tmp_path) -> list[str]:
    def make_csv_records(count: int) -> str:
        return "".join(
            f'{4 * (n % 2)},{n},,none,ann,"a {["bad", "good"][n % 2]} day"\n'
            for n in range(count)
        )

    (tmp_path / "corpus.csv").write_text(make_csv_records(66) + "broken on purpose\n")
    (tmp_path / "held-out.csv").write_text(make_csv_records(6))
    (tmp_path / "vectors.txt").write_text("good 1 0\nbad -1 0\nday 0 1\nrain 1 1\n")
    post_args = [
        "--posts",
        f"{tmp_path}/corpus.csv",
        "--test-posts",
        f"{tmp_path}/held-out.csv",
    ]
    return [
        *post_args,
        "--vectors",
        f"{tmp_path}/vectors.txt",
        "--dimension",
        "2",
        "--output",
        f"{tmp_path}/out",
    ]


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(spark, f"{tmp_path}/out/{name}").read()


def test_encode_writes_all_output_tables(files, table):
    main(
        [
            "encode",
            *files,
            "--sequence-length",
            "4",
            "--val-rows",
            "10",
            "--train-rows",
            "20",
        ]
    )
    assert rows(table("sequences").groupBy("split").count()) == [
        ("test", 6),
        ("train", 20),
        ("val", 10),
    ]
    assert rows(table("sequences").select("label", "token_ids").distinct()) == [
        (0, [3, 0, 1, 4]),
        (1, [3, 2, 1, 4]),
    ]
    assert rows(table("vocabulary")) == [("bad", 0), ("day", 1), ("good", 2)]
    assert (table("embedding_matrix").count(), table("quarantine/posts").count()) == (
        5,
        1,
    )


def test_compare_then_predict_in_batch_and_streaming_modes(
    files, table, tmp_path, monkeypatch
):
    compare_args = [
        "compare",
        *files,
        *"--epochs 5 --learning-rate 0.05 --batch-size 8 --hidden 4 --widths 1 2".split(),
    ]
    main(compare_args)
    results = rows(table("results"))
    assert [
        value for _, _, metric, _, _, value, _ in results if metric == "accuracy"
    ] == [1] * 6

    monkeypatch.delattr(minibatch, "_run_epoch")
    main(compare_args)
    assert [row[5] for row in rows(table("results"))] == pytest.approx(
        [row[5] for row in results]
    )

    main(["predict", *files, "--model", f"{tmp_path}/out/models/mlp/model"])
    assert table("predictions").filter("prediction = post_id % 2").count() == 72

    (tmp_path / "arrivals").mkdir()
    incoming_posts = [
        (n, None, None, None, None, None, text)
        for n, text in enumerate(["a bad day", "a good day"])
    ]
    handmade.write_table(tmp_path / "arrivals/1.parquet", "posts", incoming_posts)
    model_path = f"{tmp_path}/out/models/cnn_finetune/model"
    main(
        [
            "stream-scores",
            "--source",
            f"{tmp_path}/arrivals",
            "--model",
            model_path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert rows(table("scores").select("line_no", "model_prediction")) == [
        (0, 0),
        (1, 1),
    ]


def test_train_on_prepared_features_then_evaluate_and_refit(files, table, tmp_path):
    output_args = files[-2:]
    post_args = files[:4]
    model_args = ["--model", f"{tmp_path}/out/model"]
    training_args = (
        "--kind cnn --epochs 3 --learning-rate 0.05 --batch-size 4 --widths 1 2".split()
    )
    main(["encode", *files, "--sequence-length", "4"])
    with pytest.raises(ValueError, match="are not 40 ids from 0 to 4"):
        main(
            ["fit-prepared", "--prepared", output_args[1], *training_args, *output_args]
        )
    main(
        [
            "fit-prepared",
            "--prepared",
            output_args[1],
            "--sequence-length",
            "4",
            *training_args,
            *output_args,
        ]
    )
    main(["score-prepared", "--prepared", output_args[1], *model_args, *output_args])
    prepared_predictions = rows(table("predictions").select("line_no", "probability"))

    main(["evaluate", *post_args, *model_args, *output_args])
    assert (
        rows(table("predictions").select("line_no", "probability"))
        == prepared_predictions
    )
    assert rows(
        table("metrics").select("n_rejected", "n_skipped", "n", "accuracy")
    ) == [(0, 0, 6, 1), (1, 0, 66, 1)]

    main(
        [
            "refit",
            *post_args,
            *model_args,
            *training_args,
            "--output",
            f"{tmp_path}/out/again",
        ]
    )
    val_history_df = (
        table("again/course").filter("split = 'val'").select("updates", "accuracy")
    )
    assert rows(val_history_df) == [(updates, 1) for updates in (12, 16, 20, 24)]
    with pytest.raises(ValueError, match="another folder"):
        main(["refit", *post_args, *model_args, *training_args, *output_args])


def test_fit_then_refine_on_typed_tables(awkward_tables, table, tmp_path):
    main(
        [
            "fit",
            "--tables",
            awkward_tables,
            "--epochs",
            "1",
            "--hidden",
            "3",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    path_args = ["--model", f"{tmp_path}/out/model", "--output", f"{tmp_path}/out/next"]
    main(["refine", "--tables", awkward_tables, "--steps", "2", *path_args])
    losses = [loss for _, loss in rows(table("next/steps").select("step", "loss"))]
    assert losses == sorted(set(losses), reverse=True) and len(losses) == 3


def test_named_query_can_be_written_and_shown(spark, awkward_tables, tmp_path, capsys):
    main(
        [
            "query",
            "padding_tradeoff",
            "--tables",
            awkward_tables,
            "--output",
            str(tmp_path),
        ]
    )
    capsys.readouterr()
    main(["show", str(tmp_path)])
    assert "lost_tokens" in capsys.readouterr().out


@pytest.mark.parametrize("command", [[], ["query"], ["train"]])
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: tonemill" in capsys.readouterr().out
