import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_documents, prose, tokenize_lowercase
from tests.support import assert_same_table, physical_plan, rows, run_sql
from tonemill.cluster import create_local_df
from tonemill.llm import queries, set_blocks, sql
from tonemill.llm.components import connected_components, local_components
from tonemill.llm.jaccard_join import JaccardJoin
from tonemill.llm.set_trie import OrderedSets, SetTrie

SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


def reference_component_labels(neighbours: list[list[int]]) -> list[int]:
    labels = [None] * len(neighbours)
    for root in range(len(neighbours)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                stack += neighbours[node]
    return labels


def brute_force_jaccard_join(
    corpus: list[tuple], width: int, threshold: float
) -> list[tuple]:
    """Return each row's id, shingle count, component id and link count, using an all-pairs comparison."""
    shingle_sets = [
        (
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            if words
            else set()
        )
        for words in (tokenize_lowercase(text) for _, text, _ in corpus)
    ]
    min_similarity = Fraction(str(threshold))
    doc_ids = [row[0] for row in corpus]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= min_similarity * (len(a) + len(b) - overlap)

    links = [
        [m for m, b in enumerate(shingle_sets) if m != n and is_similar(a, b)]
        for n, a in enumerate(shingle_sets)
    ]
    labels = reference_component_labels(links)
    labelled_ids = [
        (doc_id, label) for doc_id, label in zip(doc_ids, labels) if doc_id is not None
    ]
    component_ids = [
        min((doc_id for doc_id, label in labelled_ids if label == root), default=None)
        for root in labels
    ]
    return list(zip(doc_ids, map(len, shingle_sets), component_ids, map(len, links)))


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a similarity chain, near and exact duplicates, a shared passage and borderline pairs."""
    rng = random.Random(4)
    long_words = prose(1, 400).split()
    base_words = prose(2, 100).split()
    texts = [" ".join(long_words[start : start + 100]) for start in range(0, 160, 4)]
    for _ in range(50):
        edited = base_words[:]
        for _ in range(rng.randint(1, 3)):
            edited[rng.randrange(100)] = rng.choice(long_words)
        texts.append(" ".join(edited))
    texts += [prose(3), prose(3).upper().replace("É", "é").replace(" ", "\t ")] * 45
    texts += [f"{prose(4, 60)} {prose(seed, 30)}" for seed in range(10, 30)]
    sizes = zip("aabbccdd", [12, 11, 11, 10, 14, 12, 13, 11])
    texts += [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    texts += ["to and fro " * 5, "to and fro " * 9, "two words", "two words more"]
    return edge_case_documents() + [
        (n, text, "web") for n, text in zip(rng.sample(range(500), len(texts)), texts)
    ]


@settings(max_examples=300, deadline=None)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_set_trie_matches_brute_force_similarity(indexed, probes, threshold):
    def to_ordered_sets(sets: list) -> OrderedSets:
        elements = [np.array(sorted(shared), np.uint64) << 60 for shared, _ in sets]
        return OrderedSets(
            elements,
            np.array([len(shared) + unique_count for shared, unique_count in sets]),
        )

    expected = [
        [len(a & b) >= threshold * (len(a | b) + m + n) for b, n in probes]
        for a, m in indexed
    ]
    assert (
        SetTrie(to_ordered_sets(indexed))
        .similar(to_ordered_sets(probes), threshold)
        .tolist()
        == expected
    )


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(7, 7), (3, 2)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    expected = reference_component_labels(
        [[a + b - node for a, b in edges if node in (a, b)] for node in range(500)]
    )
    assert local_components(500, *np.transpose(edges)).tolist() == expected
    roots = dict(
        rows(
            connected_components(
                create_local_df(spark, edges, "left bigint, right bigint")
            )
        )
    )
    labels = [roots.get(node, node) for node in range(500)]
    assert [labels.index(root) for root in labels] == expected


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9, 7), JaccardJoin(), JaccardJoin(1, 0.5, 20)], ids=str
)
def test_groups_and_link_counts_match_brute_force(spark, join):
    corpus = make_near_duplicate_corpus()
    actual = rows(join.groups(documents(spark, corpus)))
    assert Counter(actual) == Counter(
        brute_force_jaccard_join(corpus, join.width, join.threshold)
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9, 4), JaccardJoin(2, 0.7, 9)], ids=str
)
def test_dense_cluster_fast_path_matches_brute_force(spark, join, monkeypatch):
    corpus = make_near_duplicate_corpus()
    original_visit = set_blocks._visit
    visit_counts = []
    monkeypatch.setattr(set_blocks, "_FULL_BLOCKS_IN_A_CROWD", 1)
    monkeypatch.setattr(
        set_blocks,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    actual = rows(join.groups(documents(spark, corpus), count_links=False))
    assert Counter(actual) == Counter(
        row[:3] for row in brute_force_jaccard_join(corpus, join.width, join.threshold)
    )
    assert len(visit_counts) == 2


def test_block_visits_scale_linearly_with_cluster_size(spark, monkeypatch):
    corpus = [(n, f"{prose(1)} {n}", None) for n in range(400)]
    original_visit = set_blocks._visit
    visit_counts = []
    monkeypatch.setattr(
        set_blocks,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    groups_df = JaccardJoin(block_sets=4).groups(
        documents(spark, corpus), count_links=False
    )
    assert (
        rows(groups_df.groupBy("component_id").count()) == [(0, 400)]
        and sum(visit_counts) < 120
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    corpus = make_near_duplicate_corpus()
    docs = documents(spark, corpus)
    groups = brute_force_jaccard_join(corpus, 5, 0.8)
    deduped_df = JaccardJoin(block_sets=5).keep_one_of_each_group(docs)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(corpus, groups)
        if doc_id == component_id
    }
    assert deduped_df.columns == docs.columns and Counter(
        row[:3] for row in rows(deduped_df)
    ) == Counter(expected)


def test_texts_are_shuffled_once(spark):
    sets_df = JaccardJoin()._ordered_sets(
        documents(spark, edge_case_documents()), Fraction(4, 5)
    )
    sets_df.collect()
    plan = physical_plan(sets_df).partition("Initial Plan")[0]
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


@pytest.mark.parametrize("corpus", [[], [(1, None, None), (2, " ", None)]])
def test_empty_or_blank_corpus_has_no_links(spark, corpus):
    assert rows(JaccardJoin().groups(documents(spark, corpus))) == [
        (n, 0, n, 0) for n, _, _ in corpus
    ]


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, medium_tables)
    assert_same_table(
        queries.near_duplicate_groups(spark, medium_tables).toArrow(), expected
    )
