"""Check the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests import handmade
from tests.support import physical_plan
from tonemill.plans.catalog import discover_queries
from tonemill.sources.inputs import read_input, repartition_small_scan

QUERIES = discover_queries()
CLEANING_PLAN_MARKER = "<lolface> "


@pytest.fixture(scope="module")
def well_split_tables(spark, tmp_path_factory) -> str:
    """Write test tables with posts split across enough files to use every core, as in a large corpus."""
    folder = tmp_path_factory.mktemp("split")
    tables = handmade.edge_case_rows()
    num_files = spark.sparkContext.defaultParallelism
    (folder / "posts.parquet").mkdir()
    for part in range(num_files):
        handmade.write_table(
            folder / f"posts.parquet/{part}.parquet",
            "posts",
            tables["posts"][part::num_files],
        )
    for name in tables.keys() - {"posts"}:
        handmade.write_table(folder / f"{name}.parquet", name, tables[name])
    return str(folder)


@pytest.fixture
def all_plans(spark, well_split_tables, monkeypatch):
    """Return a function that collects the physical plans of a query's checkpoints and final result."""
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    def collect_plans(name: str) -> str:
        plans.append(physical_plan(QUERIES[name](spark, well_split_tables)))
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    return collect_plans


@pytest.mark.parametrize(
    "name",
    [
        "tag_text",
        "clean_posts",
        "tokenize_posts",
        "pooled_features",
        "mlp_score",
        "cnn_score",
    ],
)
def test_per_post_queries_do_not_shuffle(spark, well_split_tables, name):
    assert "Exchange" not in physical_plan(QUERIES[name](spark, well_split_tables))


@pytest.mark.parametrize(
    "name",
    [
        "tag_text",
        "clean_posts",
        "tokenize_posts",
        "length_histogram",
        "stem_dictionary",
        "model_report",
    ],
)
def test_text_processing_and_metrics_avoid_python_udfs(all_plans, name):
    assert not re.search("Python|InArrow|InPandas", all_plans(name))


@pytest.mark.parametrize(
    "name",
    [
        "clean_posts",
        "tokenize_posts",
        "length_quantiles",
        "tag_counts_by_label",
        "build_vocabulary",
        "vocabulary_ids",
        "embedding_matrix",
        "top_missing_stems",
        "stemming_lookup_changes",
        "approx_vocabulary_size",
        "approx_frequent_stems",
        "worst_errors",
        "accuracy_by_length",
        "sentiment_by_day",
    ],
)
def test_queries_clean_corpus_once_and_avoid_cross_joins(all_plans, name):
    plans = all_plans(name)
    assert plans.count(CLEANING_PLAN_MARKER) == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )


def test_scans_use_column_pruning_and_predicate_pushdown(all_plans):
    plan = all_plans("shuffle_and_split")
    assert (
        "ReadSchema: struct<line_no:bigint,polarity:int>" in plan
        and "Not(EqualTo(polarity,2))" in plan
    )
    assert "SinglePartition" not in plan


def test_repartitions_only_inputs_too_small_to_use_all_cores(
    spark, awkward_tables, well_split_tables
):
    single_file_df = repartition_small_scan(read_input(spark, awkward_tables, "posts"))
    assert single_file_df.select(F.spark_partition_id()).distinct().count() > 1
    assert "Exchange" not in physical_plan(
        repartition_small_scan(read_input(spark, well_split_tables, "posts"))
    )
