"""Tests for spelling variant grouping. The test words are synthetic and intentionally misspelled."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, rows, run_sql
from tonemill.cluster import create_local_df
from tonemill.llm import queries, spelling, sql
from tonemill.llm.edit_scan import SortedWordLists
from tonemill.llm.spelling import SpellingGrouper, extract_words


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_groups(counts: dict[str, int], grouper: SpellingGrouper) -> list[tuple]:
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= grouper.min_length and n >= grouper.min_count
    }
    neighbors = {
        word: sorted(
            (-n, other) for other, n in words.items() if is_one_edit_apart(word, other)
        )
        for word in words
    }
    parents = {
        word: ranked[0][1]
        for word, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= grouper.ratio * words[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            words.get(parents.get(w)),
        )
        for w, n in sorted(words.items())
    ]


def run_grouper(
    spark, counts: dict[str | None, int], grouper: SpellingGrouper
) -> list[tuple]:
    counts_df = create_local_df(spark, list(counts.items()), "word string, n int")
    return rows(
        grouper.group(
            with_conflicting_columns(
                counts_df.withColumn("copy", F.explode(F.array_repeat("n", "n")))
            )
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sets(st.text("ab\0é\U0001f600", min_size=1, max_size=5), min_size=1),
        min_size=1,
        max_size=3,
    )
)
def test_scan_finds_each_one_edit_pair_within_a_list_exactly_once(word_lists):
    entries = [
        (list_id, word)
        for list_id, words in enumerate(word_lists)
        for word in sorted(words)
    ]
    is_list_start = np.diff([list_id for list_id, _ in entries], prepend=-1) > 0
    actual = [
        pair
        for pairs in SortedWordLists(
            [word for _, word in entries], is_list_start
        ).near_pairs()
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == [
        (i, j, right[:-1] == left)
        for (i, (left_list_id, left)), (j, (right_list_id, right)) in combinations(
            enumerate(entries), 2
        )
        if left_list_id == right_list_id and is_one_edit_apart(left, right)
    ]


def test_scan_reuses_rows_and_skips_ranges():
    words = ["common" + "".join(letters) for letters in product("abcd", repeat=6)]
    word_lists = SortedWordLists(words, np.arange(len(words)) == 0)
    assert (
        sum(len(pairs.first) for pairs in word_lists.near_pairs())
        == len(words) * 18 // 2
    )
    brute_force_rows = 12 * len(words) * (len(words) - 1) // 2
    assert word_lists.rows_filled < brute_force_rows / 100


def test_canonical_forms_ties_and_chains_match_hand_computed_values(spark):
    counts = {
        "necessary": 2000,
        "neccessary": 200,
        "neccessery": 20,
        "neccesery": 2,
        "necesary": 201,
        "necessari": 1,
    }
    counts |= {
        "marinas": 50,
        "mariñas": 50,
        "marimas": 5,
        "marias": 900,
        "unrelated": 2,
        "unrealted": 30,
        None: 9,
    }
    assert run_grouper(spark, counts, SpellingGrouper()) == [
        ("marimas", "marinas", "marinas", 5, 2, 50),
        ("marinas", None, "marinas", 50, 2, None),
        ("mariñas", None, "mariñas", 50, 2, None),
        ("neccesery", "neccessery", "necessary", 2, 1, 20),
        ("neccessary", "necessary", "necessary", 200, 2, 2000),
        ("neccessery", "neccessary", "necessary", 20, 2, 200),
        ("necesary", None, "necesary", 201, 1, None),
        ("necessary", None, "necessary", 2000, 2, None),
        ("unrealted", None, "unrealted", 30, 0, None),
        ("unrelated", None, "unrelated", 2, 0, None),
    ]


@pytest.mark.parametrize(
    "grouper",
    [SpellingGrouper(), SpellingGrouper(1, 1, 2), SpellingGrouper(1, 1, 2, 3)],
)
def test_groups_match_brute_force_regardless_of_list_size(spark, grouper):
    rng = random.Random(4)
    words = ["".join(rng.choices("aé", k=rng.randint(1, 10))) for _ in range(900)]
    counts = {word: int(2 ** (8 * rng.random())) for word in words}
    assert run_grouper(spark, counts, grouper) == reference_groups(counts, grouper)


def test_words_with_common_prefix_are_split_into_bounded_lists(spark, monkeypatch):
    counts = {
        "internationali" + "".join(letters): 2 for letters in product("abcd", repeat=4)
    }
    grouper = SpellingGrouper(list_words=20)
    max_list_sizes = []
    original_fn = spelling.tasks.dealt

    def record_max_list_size(entries_df, *args):
        max_list_sizes.append(
            entries_df.groupBy("size", "before", "after")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_fn(entries_df, *args)

    monkeypatch.setattr(spelling.tasks, "dealt", record_max_list_size)
    assert (
        run_grouper(spark, counts, grouper) == reference_groups(counts, grouper)
        and max_list_sizes[0] <= 20
    )


def test_only_ascii_letters_are_lowercased(spark):
    docs = documents(
        spark,
        [(1, "Éclair-SHOP2go Œuf ÿ×Z", "web"), (None, "No", None), (2, None, "web")],
    )
    assert rows(extract_words(docs)) == [
        (None, "no"),
        (1, "go"),
        (1, "shop"),
        (1, "uf"),
        (1, "Éclair"),
        (1, "ÿ×z"),
    ]


def test_handles_edge_case_documents(spark, tmp_path):
    long_word = "x" * 20_000
    corpus = (
        edge_case_documents()
        + [(None, f"{long_word} {long_word[1:]} Spelling", None)] * 2
        + [(1, f"{long_word} " * 17, "web")]
    )
    assert rows(
        queries.spelling_variants(spark, write_corpus(tmp_path, corpus, []))
    ) == [
        ("spelling", None, "spelling", 2, 0, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
        (long_word, None, long_word, 20, 1, None),
    ]
    assert rows(SpellingGrouper().group(extract_words(documents(spark, [])))) == []


def test_matches_reference_sql_on_generated_documents(spark, medium_tables):
    expected = run_sql(sql.SPELLING_VARIANTS, medium_tables)
    assert_same_table(
        queries.spelling_variants(spark, medium_tables).toArrow(), expected
    )


def test_rejects_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="ratio above 1"):
        SpellingGrouper(ratio=1)
