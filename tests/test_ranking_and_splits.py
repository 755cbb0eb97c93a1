import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import rows
from tonemill.cluster import create_local_df
from tonemill.operators import ranking, splits
from tonemill.operators.splits import SplitPlan
from tonemill.plans import datasets


def make_line_numbers_df(spark, count: int, num_partitions: int = 5):
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF("line_no")


def test_positions_follow_code_point_order(spark):
    words = [
        "b",
        "",
        "\U0001f600",
        "Ａ",
        "B",
        "<user>",
        "é",
        *(f"w{number}" for number in range(300)),
    ]
    df = create_local_df(spark, [(word,) for word in words], "word string")
    expected = [(word, position) for position, word in enumerate(sorted(words))]
    assert rows(ranking.with_position(df, ["word"], "id")) == expected


def test_running_totals_are_correct_across_range_partitions(spark):
    df = make_line_numbers_df(spark, 1_000_000).withColumn("amount", F.col("line_no"))
    totals_df = ranking.with_running_total(df, ["line_no"], "amount", "before")
    assert (
        totals_df.where(
            F.col("before") * 2 == F.col("line_no") * (F.col("line_no") - 1)
        ).count()
        == 1_000_000
    )


def test_top_rows_per_group_handles_skewed_groups(spark):
    df = make_line_numbers_df(spark, 5_000, 40).withColumn("hot", F.col("line_no") > 2)
    top_df = ranking.top_rows_per_group(df, ["hot"], [F.desc("line_no")], 3, "rank")
    assert rows(top_df) == [
        (1, False, 2),
        (2, False, 1),
        (4998, True, 3),
        (4999, True, 2),
        (5000, True, 1),
    ]


def test_shuffle_positions_follow_hash_order(spark):
    positions = dict(rows(splits.with_shuffle_position(make_line_numbers_df(spark, 6))))
    assert sorted(positions, key=positions.get) == [5, 6, 3, 1, 2, 4]


@pytest.mark.parametrize(
    ("count", "plan", "val_rows", "train_rows"),
    [
        (6, SplitPlan(val_rows=2, train_rows=3), 2, 3),
        (6, SplitPlan(val_rows=4, train_rows=9), 4, 2),
        (6, SplitPlan(val_rows=9, train_rows=9), 6, 0),
        (4, SplitPlan(), 0, 4),
        (50_000, SplitPlan(seed=7), 12_121, 37_879),
    ],
)
def test_splits_have_exact_sizes(spark, count, plan, val_rows, train_rows):
    expected = zip(
        plain.shuffle_line_numbers(range(1, count + 1), plan.seed),
        ["val"] * val_rows + ["train"] * train_rows,
    )
    assert rows(splits.with_split(make_line_numbers_df(spark, count), plan)) == sorted(
        expected
    )


def test_finds_split_boundary_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", 1)
    val_df = splits.with_split(
        make_line_numbers_df(spark, 9_000), SplitPlan(val_rows=4_321)
    ).where("split = 'val'")
    assert {row.line_no for row in val_df.collect()} == set(
        plain.shuffle_line_numbers(range(1, 9_001))[:4_321]
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_batch_positions_are_contiguous_and_uncorrelated_across_epochs(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    batches = datasets.assign_batches(spark, folder).toPandas()
    assert batches.slot.between(0, 127).all()
    expected_splits = dict(
        rows(datasets.shuffle_and_split(spark, folder).select("line_no", "split"))
    )
    assert (
        len(batches) == 3 * len(expected_splits)
        and (batches.line_no.map(expected_splits) == batches.split).all()
    )
    for _, split_batches in batches.assign(
        place=128 * batches.batch_no + batches.slot
    ).groupby("split"):
        epoch_positions = split_batches.pivot(
            index="line_no", columns="epoch", values="place"
        )
        assert (
            np.sort(epoch_positions, axis=0) == np.arange(len(epoch_positions))[:, None]
        ).all()
        correlations = epoch_positions.reset_index().rank().corr().to_numpy()
        assert np.abs(correlations - np.eye(4)).max() < 5 / np.sqrt(
            len(epoch_positions)
        )


def test_batches_depend_on_seed_but_not_on_partitioning(spark):
    def collect_batches(num_partitions: int, seed: int):
        return rows(
            splits.with_batches(
                make_line_numbers_df(spark, 300, num_partitions).withColumn(
                    "split", F.lit("a")
                ),
                [1],
                seed=seed,
            )
        )

    assert (
        collect_batches(1, seed=1)
        == collect_batches(7, seed=1)
        != collect_batches(7, seed=2)
    )
