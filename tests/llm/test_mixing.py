from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    prose,
    tokenize_lowercase,
    write_corpus,
)
from tests.support import evaluate_expression, rows
from tonemill.cluster import create_local_df
from tonemill.llm import mixing, queries
from tonemill.llm.mixing import compute_capped_targets, mix_sources, van_der_corput

CORPUS = edge_case_documents() + [
    (n, prose(n, 20 + n), ["web", "news", "web", "wiki", None][n % 5])
    for n in range(150)
]


def reference_mixing_targets(
    sizes: list[int], weights: list[int], volume: float
) -> list[float]:
    capped = set()
    while True:
        budget = volume * sum(sizes) - sum(2 * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            2 * sizes[n] if n in capped else budget * weight / uncapped_weight
            for n, weight in enumerate(weights)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 2 * sizes[n]}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), max_size=8),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_single_pass_targets_match_iterative_redistribution(sources, volume):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert compute_capped_targets(sizes, weights, volume, 2) == pytest.approx(
        reference_mixing_targets(sizes, weights, volume)
    )


def test_van_der_corput_points(spark):
    assert evaluate_expression(
        spark, lambda slot: van_der_corput(slot, 3), range(8), "bigint"
    ) == [0, 4, 2, 6, 1, 5, 3, 7]
    assert evaluate_expression(
        spark, lambda slot: van_der_corput(slot, 40), [1], "bigint"
    ) == [2**39]


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(documents(spark, CORPUS), [3, 1, 2], volume=1.5, block_words=50)


def test_every_source_meets_its_target(mixture):
    shares = mixture.shares().collect()
    sources = ["Web", "books", "news", "web", "wiki", "éz", None]
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (n, len(tokenize_lowercase(t))) for n, t, _ in CORPUS
    )
    sizes = [
        sum(
            len(tokenize_lowercase(text))
            for _, text, source in CORPUS
            if source == name
        )
        for name in sources
    ]
    for name, size, target in zip(
        sources, sizes, reference_mixing_targets(sizes, [3, 1, 2, 3, 1, 2, 3], 1.5)
    ):
        source_rows = [row for row in shares if row.source == name]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 and all(
            row.taken <= 2 * row.size for row in source_rows
        )


def test_schedule_has_fixed_size_blocks_and_interleaves_sources_proportionally(mixture):
    schedule = mixture.schedule.orderBy("slot", "offset").collect()
    slots = [list(parts) for _, parts in groupby(schedule, lambda row: row.slot)]
    partial_block_counts = Counter()
    for parts in slots:
        *offsets, total = accumulate((part.words for part in parts), initial=0)
        assert (
            [part.offset for part in parts] == offsets
            and total <= 50
            and len({part.source for part in parts}) == 1
        )
        partial_block_counts[parts[0].source] += total < 50
    assert max(partial_block_counts.values()) == 1
    sources = [parts[0].source for parts in slots]
    for name, count in Counter(sources).items():
        running_counts = accumulate(source == name for source in sources)
        assert all(
            abs(seen - count * n / len(slots)) < 5
            for n, seen in enumerate(running_counts, 1)
        )


def test_shares_depend_on_seed_but_not_row_order_or_block_size(spark, mixture):
    def collect_shares(seed: int) -> list:
        return rows(
            mix_sources(
                documents(spark, CORPUS[::-1]), [3, 1, 2], 1.5, block_words=7, seed=seed
            ).shares()
        )

    assert collect_shares(0) == rows(mixture.shares()) != collect_shares(1)


def test_apply_upsamples_and_downsamples_whole_rows(spark):
    corpus = [(n, prose(n, 10), "abc"[n % 3]) for n in range(60)] + [
        (None, "twice over", "a")
    ] * 2
    docs = documents(spark, corpus)
    mixed_df = mix_sources(docs, {"a": 404, "b": 100}, volume=504 / 604).apply(docs)
    assert mixed_df.columns == docs.columns and set(rows(mixed_df)) <= set(rows(docs))
    assert rows(mixed_df.groupBy("source").count()) == [("a", 44), ("b", 10)]


def test_apply_preserves_rows_differing_only_in_extra_columns(spark):
    records = [
        (None, "same words", "a", *extras)
        for extras in [("u1", None), ("u2", None), (None, "u1")]
    ]
    docs = create_local_df(
        spark,
        records,
        "doc_id bigint, text string, source string, url string, extras string",
    )
    assert Counter(rows(mix_sources(docs, [1], volume=2).apply(docs))) == Counter(
        2 * records
    )


def test_query_interleaves_sources_across_slots(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(n, prose(n, 1024), "abc"[n % 3]) for n in range(48)], []
    )
    sampled = (
        queries.source_mix(spark, data_dir)
        .filter("taken > 0")
        .orderBy("first_slot")
        .collect()
    )
    assert {row.source for row in sampled[:8]} == set("abc")


@pytest.mark.parametrize("corpus", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_corpus_samples_nothing(spark, corpus):
    shares_df = mix_sources(documents(spark, corpus), [1]).shares()
    assert rows(shares_df) == [
        (doc_id, 0, 0, 0, 0, source) for doc_id, _, source in corpus
    ]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(documents(spark, CORPUS), [1])
