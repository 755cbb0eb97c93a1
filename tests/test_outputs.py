import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tonemill.cli import main
from tonemill.cluster import create_local_df
from tonemill.jobs.compaction import compact_table
from tonemill.sources.outputs import Table


def make_key_value_df(spark, *records):
    return create_local_df(spark, records, "key string, value int").coalesce(1)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        Table(spark, tmp_path / "missing").read()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(80).select(
                F.expr("if(id < 79, id, raise_error('stopped midway')) AS id")
            )
        )
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_replace_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    (tmp_path / "notes.json").write_text("{}")
    table = Table(spark, tmp_path)
    snapshot_df = table.replace(make_key_value_df(spark, ("a", 1)))
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])
    assert (tmp_path / "notes.json").exists()


def test_partitioned_write_preserves_column_order_even_when_empty(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert rows(
        table.replace(make_key_value_df(spark, ("a", 1), ("b", 2)), ["key"])
    ) == [("a", 1), ("b", 2)]
    assert table.replace(make_key_value_df(spark), ["key"]).dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_no in (0, 1, 1):
        table.append(make_key_value_df(spark, ("a", batch_no)), batch_no)
    assert rows(table.read()) == [("a", 0), ("a", 1)]


def test_compaction_merges_batches_into_fewer_files_without_modifying_source(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "streamed")
    for batch_no in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(make_key_value_df(spark, ("a", batch_no)), batch_no)
        assert rows(table.read()) == [("a", value) for value in range(batch_no + 1)]
    main(
        [
            "compact",
            "--table",
            f"{tmp_path}/streamed",
            "--output",
            f"{tmp_path}/compact",
        ]
    )
    compacted_df = Table(spark, tmp_path / "compact").read()
    assert rows(compacted_df) == rows(table.read()) and (
        len(compacted_df.inputFiles()),
        len(table.read().inputFiles()),
    ) == (1, 7)


def test_upserts_survive_batch_replay_and_compaction(spark, tmp_path):
    table, expected = Table(spark, tmp_path), {}
    for batch_no in (0, 1, 2, 2, 3, 4, 5, 6):
        changes = {"always": -batch_no, f"only {batch_no}": batch_no}
        table.upsert(make_key_value_df(spark, *changes.items()), batch_no, ["key"])
        expected |= changes
        assert dict(rows(table.read())) == expected
    assert rows(compact_table(spark, tmp_path, tmp_path / "compact")) == sorted(
        expected.items()
    )


def test_upsert_order_column_takes_precedence_over_arrival_order(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.upsert(make_key_value_df(spark, ("a", 9), ("b", 1)), 0, ["key"], "value")
    table.upsert(make_key_value_df(spark, ("a", 2), ("b", 3)), 1, ["key"], "value")
    assert rows(table.read()) == [("a", 9), ("b", 3)]


def test_rejects_conflicting_batch_and_streaming_writes(spark, tmp_path):
    batch_table = Table(spark, tmp_path / "replaced")
    streaming_table = Table(spark, tmp_path / "streamed")
    batch_table.replace(make_key_value_df(spark, ("a", 1)))
    for batch_no in (0, 0, 1):
        streaming_table.append(make_key_value_df(spark, ("a", 1)), batch_no)
    for table in (batch_table, streaming_table):
        with pytest.raises(ValueError, match="needs a new table"):
            table.append(make_key_value_df(spark, ("b", 2)), 0)
    with pytest.raises(ValueError, match="kept by a stream"):
        streaming_table.replace(make_key_value_df(spark, ("b", 2)))
