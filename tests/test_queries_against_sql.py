"""Check that each named query with a SQL equivalent returns the same result in Spark and DuckDB."""

import pyarrow.parquet as pq
import pytest

from tests import handmade
from tests.support import assert_same_table, run_sql
from tonemill.plans import (
    cleaning,
    datasets,
    features,
    ingestion,
    run_logs,
    scoring,
    streams,
    vocabulary,
)
from tonemill.plans.catalog import discover_queries
from tonemill.plans.sql import render_sql

QUERIES_WITHOUT_SQL = {
    "assign_batches",
    "approx_vocabulary_size",
    "approx_frequent_stems",
    "held_out_metric_intervals",
}
STREAM_RESULTS = {
    "stream_ingest_posts": "cleaned_delivery",
    "stream_vector_upserts": "last_released_vectors",
    "stream_vocabulary": "vocabulary_with_first_lines",
    "stream_score_posts": "held_out_scores",
    "stream_hourly_sentiment": "hourly_sentiment",
    "stream_metrics": "dataset_metrics",
}
QUERIES = discover_queries(
    [ingestion, datasets, cleaning, vocabulary, features, scoring, run_logs, streams]
)
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def assert_query_matches_sql(spark, name: str, tables_dir: str) -> None:
    expected = run_sql(render_sql(STREAM_RESULTS.get(name, name)), tables_dir)
    assert_same_table(QUERIES[name](spark, tables_dir).toArrow(), expected)


@pytest.fixture(scope="module")
def mixed_tables(small_tables, tmp_path_factory):
    """Combine the generated tables with the edge-case rows, using non-colliding IDs."""
    tables = {}
    for name, edge_rows in handmade.edge_case_rows().items():
        tables[name] = [
            tuple(row.values())
            for row in pq.read_table(f"{small_tables}/{name}.parquet").to_pylist()
        ]
        if name != "model_weights":
            tables[name] += [
                (row_id if name == "train_runs" else row_id + 10**12, *rest)
                for row_id, *rest in edge_rows
            ]
    return handmade.write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "pooled_features",
        "embed_sequences",
        "vector_coverage",
        "evaluate_stored_models",
        "filter_top_phrases",
        "stream_hourly_sentiment",
    ],
)
def test_query_matches_sql_when_vectors_exceed_broadcast_limit(
    spark, awkward_tables, tiny_limits, name
):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.fixture(scope="module")
def tables_without_rows(tmp_path_factory):
    model_tables = {"model_weights": handmade.edge_case_rows()["model_weights"]}
    return handmade.write_tables(tmp_path_factory.mktemp("empty"), model_tables)
