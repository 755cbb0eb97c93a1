"""Tests that streaming jobs match the batch result despite out-of-order input, a crash and a restart."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import handmade
from tests.support import assert_same_table, run_sql, session_settings
from tonemill.cluster import BATCH_BYTES
from tonemill.plans import inputs, stored_models
from tonemill.plans.sql import render_sql
from tonemill.sources.outputs import Table
from tonemill.streaming import ingestion, scoring, vocabulary
from tonemill.streaming.runner import start
from tonemill.streaming.sources import read_backfill_stream, read_file_stream


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail once, after batch 1 is written to a table but before the stream commits it to the checkpoint."""
    original_write, crashed_batches = Table._write, []

    def write_then_crash(table, df, batch_id, *args):
        part = original_write(table, df, batch_id, *args)
        if batch_id == 1 and not crashed_batches:
            crashed_batches.append(batch_id)
            raise RuntimeError("crash staged by the test")
        return part

    monkeypatch.setattr(Table, "_write", write_then_crash)


@pytest.fixture
def run_unsteadily(spark, awkward_tables, tmp_path, crash_in_second_batch):
    def run(job, source: str, result: str, expected: str) -> str:
        input_dir = tmp_path / "arrivals"
        output = f"{tmp_path}/out"
        rows = handmade.edge_case_rows()[source]
        input_dir.mkdir()
        random.Random(1).shuffle(rows)

        def write_parts_and_run(*parts: int) -> None:
            for part in parts:
                handmade.write_table(
                    input_dir / f"{part}.parquet", source, rows[part::3]
                )
            job(
                read_file_stream(spark, str(input_dir), source, files_per_batch=1),
                output=output,
            ).awaitTermination()

        with pytest.raises(StreamingQueryException, match="crash staged"):
            write_parts_and_run(0, 1)
        write_parts_and_run()
        write_parts_and_run(2)
        table = Table(spark, f"{output}/{result}")
        assert table.last_number() == 2
        assert_same_table(
            table.read().toArrow(), run_sql(render_sql(expected), awkward_tables)
        )
        return output

    return run


@pytest.mark.parametrize(
    ("job", "source", "result", "expected", "quarantine"),
    [
        (
            ingestion.ingest_posts,
            "post_lines",
            "cleaned_posts",
            "cleaned_delivery",
            "posts",
        ),
        (
            ingestion.upsert_vectors,
            "vector_lines",
            "word_vectors",
            "last_released_vectors",
            "vectors",
        ),
    ],
)
def test_ingestion(
    spark, awkward_tables, run_unsteadily, job, source, result, expected, quarantine
):
    output = run_unsteadily(job, source, result, expected)
    rejected_df = (
        Table(spark, f"{output}/quarantine/{quarantine}")
        .read()
        .select("line_no", "reason")
    )
    sql = f"SELECT line_no, reason FROM ({render_sql('rejected_lines')}) WHERE source = '{source}'"
    assert_same_table(rejected_df.toArrow(), run_sql(sql, awkward_tables))


def test_vocabulary(run_unsteadily):
    run_unsteadily(
        vocabulary.maintain_vocabulary,
        "posts",
        "vocabulary",
        "vocabulary_with_first_lines",
    )


def test_backfill_runs_in_multiple_batches_with_rocksdb_state_store(
    spark, awkward_tables, tmp_path
):
    query = vocabulary.maintain_vocabulary(
        read_backfill_stream(spark, f"{awkward_tables}/posts.parquet", "posts"),
        str(tmp_path),
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("files", [8, 16])
def test_backfill_batch_size_is_independent_of_table_size(spark, tmp_path, files):
    (tmp_path / "posts").mkdir()
    for part in range(files):
        handmade.write_table(
            tmp_path / f"posts/{part}.parquet",
            "posts",
            handmade.edge_case_rows()["posts"][:10],
        )
    batch_sizes = []
    with session_settings(
        spark, {BATCH_BYTES: 2 * (tmp_path / "posts/0.parquet").stat().st_size}
    ):
        stream = read_backfill_stream(spark, f"{tmp_path}/posts", "posts")
    start(
        stream,
        f"{tmp_path}/out",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        None,
    ).awaitTermination()
    assert batch_sizes == [20] * (files // 2)


def test_scores(spark, awkward_tables, run_unsteadily):
    scorers = stored_models.load_scorers(
        spark, awkward_tables, inputs.read_cleaned_posts(spark, awkward_tables)
    )
    run_unsteadily(
        partial(scoring.score_posts, scorers=scorers),
        "test_posts",
        "scores",
        "held_out_scores",
    )


def test_hourly_sentiment(spark, awkward_tables, run_unsteadily):
    job = partial(
        scoring.hourly_sentiment,
        scorer=stored_models.perceptron_scorer(spark, awkward_tables),
    )
    run_unsteadily(job, "posts", "hourly_sentiment", "hourly_sentiment")
