from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import session_settings
from tonemill.cluster import (
    run_concurrently,
    new_scratch_path,
    materialize,
    get_shared_folder,
)
from tonemill.files import Folder, task_file_system


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
    assert checkpoint_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(5))
    assert len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints) == 1
    assert df.count() == 5
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_task_file_system_reads_files_written_by_driver(spark, tmp_path):
    folder = Folder(spark, tmp_path / "50% of #2 é")
    folder.create("note", b"content")
    file_system, path = task_file_system(f"{folder.qualified()}/note")
    assert file_system.open_input_stream(path).read() == b"content"


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    viewfs_conf = {
        "fs.defaultFS": "viewfs://shared/",
        "fs.viewfs.mounttable.shared.link./out": tmp_path.as_uri(),
    }
    with session_settings(spark, viewfs_conf):
        assert Folder(spark, "/out/tokens").qualified() == "viewfs://shared/out/tokens"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
