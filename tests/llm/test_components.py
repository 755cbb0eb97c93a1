from pathlib import Path
from urllib.parse import urlparse

from tests.support import physical_plan, rows
from tonemill.cluster import get_shared_folder
from tonemill.llm import components
from tonemill.llm.components import connected_components


def test_long_chain_keeps_size_estimate_bounded_and_cleans_up_scratch_tables(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    scratch_before = set(shared_dir.glob("scratch-*"))
    roots = connected_components(
        spark.range(200).selectExpr("id AS left", "id + 1 AS right")
    )
    assert rows(roots.groupBy("root").count().select("count")) == [(201,)]
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**100
    assert set(shared_dir.glob("scratch-*")) == scratch_before


def test_large_node_mapping_is_not_broadcast_despite_small_file_size(
    spark, monkeypatch
):
    plans, original_fn = [], components._simplified
    monkeypatch.setattr(
        components,
        "_simplified",
        lambda df: plans.append(physical_plan(df)) or original_fn(df),
    )
    roots = connected_components(
        spark.range(0, 40_000, 2).selectExpr("id AS left", "id + 1 AS right")
    )
    plans.append(
        physical_plan(spark.range(10**9).toDF("node").join(roots, "node", "left"))
    )
    assert len(plans) == 3 and not any("Broadcast" in plan for plan in plans)
    assert (
        roots.filter("node DIV 2 = root DIV 2").count()
        == 40_000
        == 2 * roots.select("root").distinct().count()
    )
